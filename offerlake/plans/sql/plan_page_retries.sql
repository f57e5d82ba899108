-- uses: planned_pages
SELECT search_id, page_no, source, outcome AS reason,
       (SELECT count(DISTINCT r.response_id) FROM responses r WHERE r.search_id = p.search_id AND r.page_no = p.page_no)
           AS n_calls,
       status AS last_status
FROM planned_pages p
WHERE outcome NOT IN ('ok', 'empty')
