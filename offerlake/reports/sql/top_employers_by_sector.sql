-- uses: current_offers
WITH posted AS (
    SELECT coalesce(sector, 'unknown') AS sector, date_trunc('month', created_at)::DATE AS month_start, employer_id,
           employer_name, count(*) AS n_offers
    FROM current_offers JOIN employers USING (employer_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT sector, month_start,
       (row_number() OVER (PARTITION BY sector, month_start ORDER BY n_offers DESC, employer_id))::INT AS rank_no,
       employer_id, employer_name, n_offers, n_offers / sum(n_offers) OVER (PARTITION BY sector, month_start)
           AS offer_share
FROM posted
QUALIFY rank_no <= 10
