-- uses: current_offers
WITH dated AS (
    SELECT *, created_at::DATE AS dt FROM current_offers WHERE created_at IS NOT NULL
), days AS (
    SELECT source, dt, count(offer_id) AS n_offers, count(DISTINCT employer_id) AS n_employers
    FROM (SELECT source, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
        FROM dated GROUP BY source)
    LEFT JOIN dated USING (source, dt)
    GROUP BY ALL
)
SELECT *, avg(n_offers) OVER (PARTITION BY source ORDER BY dt ROWS 6 PRECEDING) AS avg_7d,
       (sum(n_offers) OVER (PARTITION BY source ORDER BY dt))::BIGINT AS running_total
FROM days
