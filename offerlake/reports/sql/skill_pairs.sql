-- uses: current_offers
WITH asked AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS n
    FROM (SELECT offer_id, unnest(skill_set) AS skill FROM current_offers)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT offer_id) FROM asked) / (a.n * b.n) AS lift
FROM asked a JOIN asked b ON a.offer_id = b.offer_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n
HAVING count(*) >= 3
