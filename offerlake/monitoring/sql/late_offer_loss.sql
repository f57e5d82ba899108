WITH waits AS (
    SELECT source, created_at::DATE AS dt,
           greatest(0, ceil((epoch_us(received_at) - epoch_us(dt + INTERVAL 30 HOUR)) / 86400e6)) AS wait
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY received_at, record_id) = 1
)
SELECT source, dt, count(*) AS n_offers, count(*) FILTER (wait > 0) AS n_missed, n_missed / n_offers AS missed_share,
       max(wait)::INT AS lookback_days
FROM waits
WHERE dt IS NOT NULL
GROUP BY source, dt
