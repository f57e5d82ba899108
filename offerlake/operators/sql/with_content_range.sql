SELECT DISTINCT response_id,
       try_cast(regexp_extract(content_range, '(\d+)-(\d+)/(\d+)', 1) AS BIGINT) AS first_row,
       try_cast(regexp_extract(content_range, '(\d+)-(\d+)/(\d+)', 2) AS BIGINT) AS last_row,
       try_cast(regexp_extract(content_range, '(\d+)-(\d+)/(\d+)', 3) AS BIGINT) AS total_rows
FROM responses
WHERE source = 'range'
