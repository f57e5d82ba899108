-- uses: current_offers
WITH asked AS (
    SELECT offer_id, employer_id, len(skill_set) AS n, unnest(skill_set) AS skill FROM current_offers
), pairs AS (
    SELECT a.offer_id, b.offer_id AS similar_offer_id, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM asked a JOIN asked b USING (skill)
    WHERE a.offer_id <> b.offer_id AND NOT coalesce(a.employer_id = b.employer_id, false)
    GROUP BY a.offer_id, b.offer_id, a.n, b.n
    HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*))
)
SELECT *, (row_number() OVER (PARTITION BY offer_id ORDER BY jaccard DESC, similar_offer_id))::INT AS rank_no
FROM pairs
QUALIFY rank_no <= 5
