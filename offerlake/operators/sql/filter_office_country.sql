SELECT record_id, offer_id, len(offices)::INT AS n_offices,
       len(list_filter(offices, lambda office: office.country_code = 'FR'))::INT AS n_matching
FROM offers
WHERE n_matching > 0
