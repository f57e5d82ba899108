WITH calendar AS (
    SELECT source, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM raw_lines GROUP BY source
), days AS (
    SELECT source, dt, count(line_id) AS n_lines FROM calendar LEFT JOIN raw_lines USING (source, dt) GROUP BY ALL
)
SELECT d.source, d.dt, d.n_lines, median(e.n_lines) AS baseline,
       CASE WHEN d.n_lines = 0 THEN 'missing' WHEN coalesce(baseline, 0) = 0 THEN 'ok'
            WHEN d.n_lines < baseline / 2 THEN 'low' WHEN d.n_lines > baseline * 2 THEN 'high' ELSE 'ok' END AS flag
FROM days d LEFT JOIN days e ON e.source = d.source AND d.dt - e.dt IN (7, 14, 21, 28)
GROUP BY d.source, d.dt, d.n_lines
