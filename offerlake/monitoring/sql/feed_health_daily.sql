SELECT source, fetched_at::DATE AS dt, count(*) AS n_calls, count(*) FILTER (status IS NULL OR status >= 400)
       AS n_failed,
       count(*) FILTER (status = 429) AS n_throttled, count(*) FILTER (response_id > first_id) AS n_retries,
       sum(strlen(coalesce(body, '')))::BIGINT AS body_bytes,
       quantile_disc(elapsed_ms, 0.5) AS p50_ms, quantile_disc(elapsed_ms, 0.95) AS p95_ms
FROM (
    SELECT *, min(response_id) OVER (PARTITION BY search_id, page_no) AS first_id
    FROM (SELECT DISTINCT * FROM responses)
)
GROUP BY ALL
