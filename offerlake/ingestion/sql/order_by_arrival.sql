SELECT source, dt, row_number() OVER (PARTITION BY source, dt ORDER BY line_id) AS line_no, payload FROM raw_lines
