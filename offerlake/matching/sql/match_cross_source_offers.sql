-- uses: alike_offers
SELECT offer_id AS paged_offer_id, first(other_id ORDER BY gap, other_id) AS range_offer_id, count(*) AS n_candidates
FROM alike_offers
WHERE source = 'paged' AND other_source = 'range'
GROUP BY offer_id
