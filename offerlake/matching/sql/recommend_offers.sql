-- uses: current_offers
WITH located AS (
    SELECT town_code, radians(latitude) AS lat, radians(longitude) AS lon FROM towns WHERE lat + lon IS NOT NULL
), reach AS (
    SELECT seeker_id, b.town_code,
           2 * 6371 * asin(least(1, sqrt(
               sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
    FROM seekers JOIN located a USING (town_code), located b
    WHERE km <= coalesce(radius_km, 30)
), near AS (
    SELECT seeker_id, offer_id, min(km) AS distance_km
    FROM reach JOIN (SELECT offer_id, unnest(offices).town_code AS town_code FROM current_offers) USING (town_code)
    GROUP BY ALL
), profiles AS (
    SELECT seeker_id, list_distinct(list_filter(list_transform(skills, lambda s: lower(trim(s, ' '))),
           lambda s: s <> '')) AS own
    FROM seekers
), scored AS (
    SELECT *, len(list_intersect(own, skill_set)) / len(list_distinct(list_concat(own, skill_set))) AS score
    FROM near JOIN profiles USING (seeker_id) JOIN current_offers USING (offer_id)
    WHERE list_has_any(own, skill_set)
)
SELECT seeker_id,
       (row_number() OVER (PARTITION BY seeker_id ORDER BY score DESC, created_at DESC NULLS LAST, offer_id))::INT
           AS rank_no,
       offer_id, score, distance_km
FROM scored
QUALIFY rank_no <= 10
