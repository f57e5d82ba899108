-- uses: current_offers
WITH dated AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, skill_set, count(*) OVER (PARTITION BY week_start)
           AS n_week
    FROM current_offers
    WHERE created_at IS NOT NULL
), demand AS (
    SELECT week_start, skill, n_week, count(*) AS n_offers
    FROM (SELECT *, unnest(skill_set) AS skill FROM dated) GROUP BY ALL
)
SELECT d.week_start, d.skill, d.n_offers, d.n_offers / d.n_week AS offer_share,
       (rank() OVER (PARTITION BY d.week_start ORDER BY d.n_offers DESC))::INT AS rank_no,
       d.n_offers - coalesce(e.n_offers, 0) AS delta
FROM demand d LEFT JOIN demand e ON e.skill = d.skill AND e.week_start = d.week_start - 7
