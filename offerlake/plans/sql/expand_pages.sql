-- uses: planned_pages
SELECT search_id, page_no FROM planned_pages WHERE source = 'paged' AND page_no > 0
