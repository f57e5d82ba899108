-- uses: parsed_lines, landed_offers
WITH lines AS (
    SELECT source, dt, line_no, offer_ref FROM landed_offers
    UNION ALL
    SELECT source, dt, line_id, if(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL)
    FROM parsed_lines ANTI JOIN landed_offers USING (source, dt)
)
SELECT source, dt, source || '/offres_' || dt || '.json' AS object_name, any_value(old.n) AS lines_meanwhile,
       count(*) AS n_lines, arg_min_null(offer_ref, line_no) AS first_ref, arg_max_null(offer_ref, line_no) AS last_ref
FROM lines LEFT JOIN (SELECT source, dt, count(*) AS n FROM raw_lines GROUP BY ALL) AS old USING (source, dt)
GROUP BY source, dt
