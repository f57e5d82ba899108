SELECT search_id, run_at::DATE - 1 AS dt,
       strftime(dt, '%Y-%m-%dT00:00:00Z') AS min_creation_date, strftime(dt, '%Y-%m-%dT23:59:59Z') AS max_creation_date,
       epoch(dt)::BIGINT AS min_epoch, min_epoch + 86399 AS max_epoch
FROM searches
