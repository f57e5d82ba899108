SELECT record_id, offer_id, source, created_at FROM offers WHERE created_at::DATE = DATE '2024-01-15'
