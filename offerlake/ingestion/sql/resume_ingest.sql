-- uses: landed_offers
SELECT source, dt, if(dt <= '2024-01-31', 1, 2) AS finished_in, count(line_no) AS n_lines,
       count(DISTINCT offer_ref) AS n_refs
FROM (SELECT DISTINCT source, run_at::DATE - 1 AS dt FROM searches) LEFT JOIN landed_offers USING (source, dt)
GROUP BY source, dt
