-- uses: current_offers
WITH placed AS (
    SELECT offer_id, employer_id, country_code, coalesce(region_name, 'unknown') AS region_name, town_code
    FROM (SELECT offer_id, employer_id, unnest(offices).town_code AS town_code FROM current_offers)
    JOIN towns USING (town_code)
)
SELECT CASE grouping(country_code, region_name, town_code)
           WHEN 0 THEN 'town' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all' END AS place_level,
       country_code, region_name, town_code, count(DISTINCT offer_id) AS n_offers,
       count(DISTINCT employer_id) AS n_employers
FROM placed
GROUP BY ROLLUP (country_code, region_name, town_code)
HAVING count(*) > 0
