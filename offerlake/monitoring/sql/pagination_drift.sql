-- uses: classified_calls, page_elements
WITH pages AS (
    SELECT search_id, count(*)::INT AS n_pages, sum(n_offers)::BIGINT AS n_offers, min(total) AS min_total,
           max(total) AS max_total
    FROM classified_calls
    WHERE is_answer AND outcome = 'ok'
    GROUP BY search_id
    HAVING count(*) >= 2
), refs AS (
    SELECT search_id, offer_ref, count(DISTINCT page_no) AS on_pages
    FROM page_elements
    WHERE is_answer AND outcome = 'ok' AND offer_ref IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_repeated > 0 OR coalesce(min_total < max_total, false) AS drifted
FROM (
    SELECT pages.*, count(offer_ref) AS n_refs, count(*) FILTER (on_pages > 1) AS n_repeated
    FROM pages LEFT JOIN refs USING (search_id)
    GROUP BY ALL
)
