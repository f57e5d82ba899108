-- Every page that a search calls for, with its last call if there is one.
-- uses: classified_calls
WITH plans AS (
    SELECT s.*, s.run_at::DATE - 1 AS dt, c.total AS advertised,
           try_cast(c.header.first AS BIGINT) AS first_row, try_cast(c.header.last AS BIGINT) AS last_row, c.n_pages
    FROM searches s
    LEFT JOIN classified_calls c ON c.search_id = s.search_id AND c.page_no = 0 AND c.is_answer AND c.outcome = 'ok'
), pages AS (
    SELECT *, unnest(list_concat([0], if(
        source = 'range',
        list_filter(range(1, 30), lambda n: first_row + 150 * (n - 1) < advertised
            AND first_row + 150 * (n - 1) <= 3000),
        range(1, coalesce(n_pages, 0)))))::INT AS page_no
    FROM plans
)
SELECT p.*, c.response_id, c.status, coalesce(c.outcome, 'unrecorded') AS outcome, coalesce(c.n_offers, 0) AS n_offers,
       if(p.page_no = 0, '0-149', (first_row + 150 * p.page_no) || '-' || (last_row + 150 * p.page_no)) AS row_range,
       bool_and(coalesce(c.outcome = 'ok', false)) OVER (PARTITION BY p.search_id ORDER BY p.page_no) AS kept
FROM pages p
LEFT JOIN classified_calls c ON c.search_id = p.search_id AND c.page_no = p.page_no AND c.is_answer
