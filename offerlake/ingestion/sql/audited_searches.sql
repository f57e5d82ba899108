-- Each search with how far it was read.
-- uses: planned_pages
SELECT search_id, source, keyword, run_at, dt, advertised, count(*)::INT AS pages_planned,
       (count(*) FILTER (kept))::INT AS pages_kept,
       coalesce(arg_min(outcome, page_no) FILTER (NOT kept), 'done') AS ending,
       coalesce(sum(n_offers) FILTER (kept), 0)::BIGINT AS n_fetched
FROM planned_pages
GROUP BY ALL
