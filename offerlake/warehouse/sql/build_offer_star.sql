-- uses: current_offers
WITH main_towns AS (
    SELECT offer_id, town_code, region_name
    FROM (SELECT offer_id, unnest(offices).town_code AS town_code, generate_subscripts(offices, 1) AS n
        FROM current_offers)
    JOIN towns USING (town_code)
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY n) = 1
)
SELECT offer_id, source, created_at::DATE AS dt, coalesce(employer_name, 'unknown') AS employer_name,
       coalesce(sector, 'unknown') AS sector, coalesce(town_code, 'unknown') AS town_code,
       coalesce(region_name, 'unknown') AS region_name, yearly_pay
FROM current_offers LEFT JOIN employers USING (employer_id) LEFT JOIN main_towns USING (offer_id)
