SELECT record_id, offer_id, source, published_at_timestamp
FROM offers
WHERE published_at_timestamp BETWEEN 1705276800 AND 1705363199
