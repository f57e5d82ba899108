-- Lists every open offer on every day, and compares each day with the one before.
WITH versions AS (
    SELECT offer_id, record_id, updated_at, offices FROM offers
    QUALIFY row_number() OVER (PARTITION BY offer_id, updated_at::DATE ORDER BY updated_at DESC, record_id DESC) = 1
), ends AS (
    SELECT *, least(
        lead(updated_at::DATE) OVER (PARTITION BY offer_id ORDER BY updated_at),
        (SELECT min(closed_at)::DATE FROM closures c WHERE c.offer_id = v.offer_id AND closed_at >= updated_at),
        DATE '2024-03-04') AS ended
    FROM versions v
), regions AS (
    SELECT DISTINCT record_id, country_code, region_name
    FROM (SELECT record_id, unnest(offices).town_code AS town_code FROM versions) JOIN towns USING (town_code)
), open AS (
    SELECT DISTINCT offer_id, coalesce(country_code, 'unknown') AS country_code,
           coalesce(region_name, 'unknown') AS region_name,
           unnest(range(updated_at::DATE, ended, INTERVAL 1 DAY))::DATE AS dt, true AS is_open
    FROM ends LEFT JOIN regions USING (record_id)
), day_before AS (
    SELECT offer_id, country_code, region_name, dt + 1 AS dt, true AS was_open FROM open WHERE dt < DATE '2024-03-03'
)
SELECT country_code, region_name, dt, count(is_open) AS n_open, count(*) - count(was_open) AS n_entered,
       count(*) - count(is_open) AS n_left
FROM open FULL JOIN day_before USING (offer_id, country_code, region_name, dt)
GROUP BY country_code, region_name, dt
