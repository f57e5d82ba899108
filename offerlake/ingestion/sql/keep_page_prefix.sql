-- uses: planned_pages
SELECT search_id, page_no, response_id, outcome, n_offers FROM planned_pages WHERE kept
