-- uses: classified_calls
WITH plans AS (
    SELECT search_id, if(
        source = 'range',
        len(list_filter(range(1, 30), lambda n: header.first::BIGINT + 150 * (n - 1) <= least(total - 1, 3000))),
        greatest(n_pages - 1, 0)) AS last_page
    FROM classified_calls
    WHERE is_answer AND page_no = 0 AND outcome = 'ok'
), pages AS (
    SELECT *, coalesce(last_page, 0) + 1 AS pages_expected, page_no BETWEEN 0 AND pages_expected - 1 AS expected
    FROM classified_calls LEFT JOIN plans USING (search_id)
    WHERE is_answer
)
SELECT search_id, pages_expected::INT AS pages_expected,
       (count(*) FILTER (expected AND outcome IN ('ok', 'empty')))::INT AS pages_good,
       coalesce(sum(n_offers) FILTER (expected), 0)::BIGINT AS n_offers,
       CASE WHEN pages_good = pages_expected THEN 'complete' WHEN count(*) FILTER (expected) > pages_good THEN 'failed'
            ELSE 'waiting' END AS progress
FROM pages
GROUP BY search_id, pages_expected
