-- uses: landed_offers
SELECT source, dt, line_no, offer_ref, search_id, keyword,
       row_number() OVER (PARTITION BY search_id ORDER BY line_no) AS result_no
FROM landed_offers
