-- The elements of the calls whose status promises content.
-- uses: page_elements
SELECT * FROM page_elements WHERE status < 400 AND NOT (source = 'range' AND status = 204)
