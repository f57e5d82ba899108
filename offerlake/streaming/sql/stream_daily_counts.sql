-- uses: filter_keyword, filter_office_country
SELECT source, DATE '1970-01-01' + (published_at_timestamp // 86400)::INT AS dt, count(DISTINCT offer_id) AS n_offers
FROM offers SEMI JOIN filter_keyword USING (record_id) SEMI JOIN filter_office_country USING (record_id)
WHERE published_at_timestamp BETWEEN 1 AND 9999999999
GROUP BY ALL
