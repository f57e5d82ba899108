-- uses: planned_pages
SELECT search_id, greatest(ceil(max(advertised - first_row) / 150), 0)::INT AS uncapped_last_page,
       max(page_no) AS last_page
FROM planned_pages
WHERE source = 'range'
GROUP BY search_id
