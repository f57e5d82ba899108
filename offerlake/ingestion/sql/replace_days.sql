-- uses: null_empty_objects
SELECT source, dt, source || '/offres_' || dt || '.json' AS object_name, count(*) AS n_lines,
       strlen(string_agg(if(source = 'range', cleaned, payload), chr(10))) AS n_bytes
FROM raw_lines JOIN null_empty_objects USING (line_id)
GROUP BY source, dt
