-- uses: centralise_offers
WITH keyed AS (
    SELECT *, trim(regexp_replace(lower(employer_name), ' +', ' ', 'g'), ' ') AS name_key FROM employers
), listed AS (
    SELECT name_key, min(employer_id) AS employer_id, count(*) AS n_ids,
           first(sector ORDER BY n_in_sector DESC, sector) AS sector
    FROM (SELECT *, count(sector) OVER (PARTITION BY name_key, sector) AS n_in_sector FROM keyed)
    GROUP BY name_key
), posting AS (
    SELECT trim(regexp_replace(lower(employer_name), ' +', ' ', 'g'), ' ') AS name_key,
           count(*) FILTER (source = 'range') AS n_range, count(*) FILTER (source = 'paged') AS n_paged,
           min(first_dt) AS first_dt, max(last_dt) AS last_dt
    FROM centralise_offers
    GROUP BY ALL
)
SELECT name_key, employer_id, coalesce(n_ids, 0) AS n_ids, sector, coalesce(n_range, 0) AS n_range_offers,
       coalesce(n_paged, 0) AS n_paged_offers, first_dt, last_dt
FROM listed FULL JOIN posting USING (name_key)
WHERE name_key <> ''
