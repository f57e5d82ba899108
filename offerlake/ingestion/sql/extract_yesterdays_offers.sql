-- uses: current_offers, filter_keyword, filter_office_country, filter_published_epoch
SELECT offer_id, title, source || '/offres_2024-01-15.json' AS object_name,
       count(*) OVER (PARTITION BY source) AS n_in_object
FROM current_offers
SEMI JOIN filter_keyword USING (record_id)
SEMI JOIN filter_office_country USING (record_id)
SEMI JOIN filter_published_epoch USING (record_id)
