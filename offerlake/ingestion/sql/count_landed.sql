SELECT source, dt, source || '/offres_' || dt || '.json' AS object_name, count(*) AS n_lines,
       strlen(string_agg(payload, chr(10))) AS n_bytes
FROM raw_lines
GROUP BY source, dt
