WITH placed AS (
    SELECT offer_id, received_at, list_transform(skills, lambda s: nullif(lower(trim(s, ' ')), '')) AS asked,
           unnest(offices).town_code AS town_code
    FROM offers
), announced AS (
    SELECT seeker_id, offer_id, min(received_at)::DATE AS dt
    FROM placed JOIN seekers USING (town_code)
    WHERE list_unique(list_intersect(asked, list_transform(skills, lambda s: lower(trim(s, ' '))))) >= 2
    GROUP BY ALL
)
SELECT seeker_id, dt, count(*) AS n_offers, min(offer_id) AS first_offer_id FROM announced GROUP BY ALL
