-- The lines that ingestion lands, without their text.
-- uses: audited_searches, page_elements
WITH chosen AS (
    FROM audited_searches
    WHERE ending <> 'malformed' AND n_fetched > 0
    QUALIFY row_number() OVER (PARTITION BY source, dt, keyword ORDER BY run_at DESC, search_id DESC) = 1
)
SELECT s.source, s.dt, search_id, s.keyword, o.offer_ref,
       row_number() OVER (PARTITION BY s.source, s.dt ORDER BY search_id, o.page_no, o.pos) AS line_no
FROM chosen s JOIN page_elements o USING (search_id)
WHERE o.is_answer AND o.page_no BETWEEN 0 AND s.pages_kept - 1
