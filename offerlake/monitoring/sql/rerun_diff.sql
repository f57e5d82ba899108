-- uses: returned_offers
WITH refs AS (
    SELECT DISTINCT search_id, offer_ref FROM returned_offers WHERE is_answer AND offer_ref IS NOT NULL
), reruns AS (
    SELECT search_id,
           lag(search_id) OVER (PARTITION BY source, keyword, run_at::DATE ORDER BY run_at, search_id)
               AS previous_search_id
    FROM searches
    QUALIFY previous_search_id IS NOT NULL
), later AS (
    SELECT r.search_id, offer_ref, previous_search_id FROM reruns r JOIN refs ON refs.search_id = r.search_id
), earlier AS (
    SELECT r.search_id, offer_ref, previous_search_id FROM reruns r JOIN refs ON refs.search_id = r.previous_search_id
)
SELECT *, 'added' AS difference FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
