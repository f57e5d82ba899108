-- uses: current_offers
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY offer_id ORDER BY updated_at, record_id) AS age FROM offers
), deliveries AS (
    SELECT offer_id, date_trunc('month', received_at)::DATE AS month, max(age) AS newest FROM ranked GROUP BY ALL
), applied AS (
    FROM deliveries QUALIFY newest = max(newest) OVER (PARTITION BY offer_id ORDER BY month)
)
SELECT offer_id, record_id, updated_at, title, min(month) AS inserted_in, (count(*) - 1)::INT AS n_updates
FROM current_offers JOIN applied USING (offer_id)
GROUP BY ALL
