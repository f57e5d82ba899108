-- uses: published_copies
WITH numbered AS (
    SELECT publication_id, payload, row_number() OVER (PARTITION BY publication_id ORDER BY line_id) AS line_no,
           row_number() OVER (PARTITION BY publication_id, payload ORDER BY line_id) AS repeat_no
    FROM publication_lines
), newer AS (
    SELECT * FROM numbered SEMI JOIN (FROM published_copies WHERE replaced_id IS NOT NULL) USING (publication_id)
), older AS (
    SELECT c.publication_id, payload, line_no, repeat_no
    FROM published_copies c JOIN numbered n ON n.publication_id = c.replaced_id
), turnover AS (
    SELECT publication_id, count(newer.line_no + older.line_no) AS n_kept,
           count(*) - count(older.line_no) AS n_added, count(*) - count(newer.line_no) AS n_removed
    FROM newer FULL JOIN older USING (publication_id, payload, repeat_no) GROUP BY ALL
), first_changes AS (
    SELECT publication_id, min(line_no) AS first_change
    FROM newer FULL JOIN older USING (publication_id, line_no)
    WHERE newer.payload IS DISTINCT FROM older.payload GROUP BY ALL
)
SELECT publication_id, replaced_id, source, dt, n_kept, n_added, n_removed, first_change
FROM published_copies JOIN turnover USING (publication_id) LEFT JOIN first_changes USING (publication_id)
