-- uses: published_copies
WITH fullest AS (
    FROM published_copies
    QUALIFY row_number() OVER (PARTITION BY source, dt ORDER BY n_lines DESC, published_at DESC, publication_id DESC) = 1
)
SELECT c.source, c.dt, c.publication_id, c.n_lines AS lines_before, f.publication_id AS restored_id,
       coalesce(f.n_lines, c.n_lines) AS n_lines, coalesce(f.n_bytes, c.n_bytes) AS n_bytes
FROM published_copies c
LEFT JOIN fullest f ON f.source = c.source AND f.dt = c.dt AND 100 * c.n_lines < 80 * f.n_lines
WHERE c.is_current
