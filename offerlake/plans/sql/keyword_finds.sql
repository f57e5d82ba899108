-- The offers that each keyword finds.
-- uses: returned_offers
SELECT DISTINCT s.keyword, o.source || '/' || o.offer_ref AS offer
FROM returned_offers o JOIN searches s USING (search_id)
WHERE o.offer_ref IS NOT NULL
