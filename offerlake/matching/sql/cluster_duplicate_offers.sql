-- uses: current_offers, alike_offers
WITH RECURSIVE reached AS (
    SELECT offer_id, offer_id AS origin
    FROM current_offers ANTI JOIN (FROM alike_offers WHERE other_id < offer_id) USING (offer_id)
    UNION
    SELECT a.other_id, r.origin FROM reached r JOIN alike_offers a USING (offer_id) WHERE r.origin < a.other_id
)
SELECT offer_id, vacancy_id, count(*) OVER vacancy AS n_offers, (count(DISTINCT source) OVER vacancy)::INT AS n_sources
FROM (SELECT offer_id, min(origin) AS vacancy_id FROM reached GROUP BY offer_id) JOIN current_offers USING (offer_id)
WINDOW vacancy AS (PARTITION BY vacancy_id)
