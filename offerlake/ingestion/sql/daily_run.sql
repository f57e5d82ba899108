-- uses: landed_offers
SELECT *, n_offers > 0 AS written
FROM (
    SELECT f.source, DATE '2024-01-15' AS dt, f.source || '/offres_2024-01-15.json' AS object_name,
           (SELECT count(*) FROM searches s WHERE s.source = f.source AND s.run_at::DATE = '2024-01-16') AS n_searches,
           count(DISTINCT l.keyword) AS n_keywords, count(l.line_no) AS n_offers
    FROM (VALUES ('range'), ('paged')) f(source)
    LEFT JOIN landed_offers l ON l.source = f.source AND l.dt = '2024-01-15'
    GROUP BY f.source
)
