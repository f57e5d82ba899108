-- Compares every seeker with every offer that shares a skill.
-- uses: current_offers
WITH held AS (
    SELECT DISTINCT seeker_id, lower(trim(unnest(skills), ' ')) AS skill FROM seekers
), needed AS (
    FROM (SELECT DISTINCT offer_id, lower(trim(unnest(skills), ' ')) AS skill FROM current_offers) WHERE skill != ''
), gaps AS (
    SELECT pairs.seeker_id, count(*) - count(held.skill) AS n_lacking,
           min(needed.skill) FILTER (held.skill IS NULL) AS skill
    FROM (SELECT DISTINCT seeker_id, offer_id FROM held JOIN needed USING (skill)) AS pairs
    JOIN needed USING (offer_id)
    LEFT JOIN held ON held.seeker_id = pairs.seeker_id AND held.skill = needed.skill
    GROUP BY pairs.seeker_id, offer_id
), unlocked AS (
    SELECT seeker_id, skill, count(*) AS n_unlocked FROM gaps WHERE n_lacking = 1 GROUP BY ALL
), qualified AS (
    SELECT seeker_id, count(*) AS n_offers FROM gaps WHERE n_lacking = 0 GROUP BY ALL
)
SELECT seeker_id, row_number() OVER (PARTITION BY seeker_id ORDER BY n_unlocked DESC, skill)::INT AS rank_no, skill,
       n_unlocked, coalesce(n_offers, 0) AS n_qualified
FROM unlocked LEFT JOIN qualified USING (seeker_id)
QUALIFY rank_no <= 3
