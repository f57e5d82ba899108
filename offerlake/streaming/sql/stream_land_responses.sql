-- uses: returned_offers
SELECT o.source, run_at::DATE - 1 AS dt, count(*) AS n_lines, count(DISTINCT offer_ref) AS n_refs,
       count(*) FILTER (coalesce(json_type(offer), 'NULL') = 'NULL' OR (o.source = 'range' AND n_fields = 0))
           AS n_null_lines
FROM returned_offers o JOIN searches USING (search_id)
GROUP BY ALL
