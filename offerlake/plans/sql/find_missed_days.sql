-- uses: planned_pages
WITH days AS (
    SELECT source, keyword, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM planned_pages
    GROUP BY source, keyword
), uncovered AS (
    SELECT source, keyword, dt, count(search_id) AS n_searches
    FROM days LEFT JOIN (FROM planned_pages WHERE page_no = 0) USING (source, keyword, dt)
    GROUP BY ALL
    HAVING count(*) FILTER (status < 400) = 0
)
SELECT source, keyword, min(dt) AS first_dt, max(dt) AS last_dt, count(*)::INT AS n_days,
       sum(n_searches)::BIGINT AS n_failed_searches
FROM (SELECT *, dt - (row_number() OVER (PARTITION BY source, keyword ORDER BY dt))::INT AS stretch FROM uncovered)
GROUP BY source, keyword, stretch
