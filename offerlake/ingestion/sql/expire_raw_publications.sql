WITH copies AS (
    SELECT publication_id, source, dt, written_at, published_at, count(*) AS n_lines,
           (sum(strlen(payload)) + count(*) - 1)::BIGINT AS n_bytes
    FROM publications JOIN publication_lines USING (publication_id) GROUP BY ALL
), published AS (
    SELECT *, lead(published_at) OVER (PARTITION BY source, dt ORDER BY published_at, publication_id) AS unused_since
    FROM copies WHERE published_at IS NOT NULL
), unused AS (
    SELECT *, 'replaced' AS reason FROM published
    UNION ALL SELECT *, written_at, 'abandoned' FROM copies WHERE published_at IS NULL
)
SELECT u.publication_id, u.source, u.dt, reason, u.unused_since, u.n_lines, u.n_bytes,
       latest.publication_id AS current_id, latest.n_lines AS current_lines
FROM unused u
LEFT JOIN published latest ON latest.source = u.source AND latest.dt = u.dt AND latest.unused_since IS NULL
WHERE u.unused_since <= TIMESTAMP '2024-03-04 12:00:00' - INTERVAL 168 HOUR
