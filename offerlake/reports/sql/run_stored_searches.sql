-- uses: current_offers, tag_offers_by_term
WITH dated AS (
    SELECT offer_id, source,
           CASE WHEN source = 'range' THEN created_at::DATE
                WHEN published_at_timestamp BETWEEN 1 AND 9999999999
                     AND list_contains(list_transform(offices, lambda office: office.country_code), 'FR')
                    THEN DATE '1970-01-01' + (published_at_timestamp // 86400)::INT END AS dt
    FROM current_offers
)
SELECT term, source, dt, count(*) AS n_offers, ceil(count(*) / if(source = 'range', 150, 30))::BIGINT AS n_pages
FROM dated JOIN tag_offers_by_term USING (offer_id)
WHERE dt IS NOT NULL
GROUP BY term, source, dt
