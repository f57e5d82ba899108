-- uses: planned_pages
SELECT search_id, page_no, keyword, dt || 'T00:00:00Z' AS min_creation_date, dt || 'T23:59:59Z' AS max_creation_date,
       row_range
FROM planned_pages
WHERE source = 'range'
