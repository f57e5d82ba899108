-- uses: planned_pages
SELECT search_id, page_no, row_range FROM planned_pages WHERE source = 'range' AND page_no > 0
