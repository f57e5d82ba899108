WITH copies AS (
    SELECT publication_id, source, dt, published_at, count(*) AS n_lines,
           (sum(strlen(payload)) + count(*) - 1)::BIGINT AS n_bytes
    FROM publications JOIN publication_lines USING (publication_id) WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT *, lag(publication_id) OVER of_day AS replaced_id, lead(publication_id) OVER of_day IS NULL AS is_current
FROM copies
WINDOW of_day AS (PARTITION BY source, dt ORDER BY published_at, publication_id)
