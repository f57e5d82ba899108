WITH calls AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT response_id, source, fetched_at, status FROM responses)
)
SELECT source, window_start, count(*) AS n_calls, count(*) FILTER (status IS NULL OR status >= 400) AS n_failed
FROM calls
GROUP BY source, window_start
HAVING n_failed >= 4 AND 2 * n_failed >= n_calls
