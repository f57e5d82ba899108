-- uses: current_offers
WITH checked AS (
    SELECT source,
           coalesce(trim(title, ' '), '') = '' AS title_missing,
           created_at IS NULL AS created_missing,
           published_at_timestamp NOT BETWEEN 1 AND 9999999999 AS epoch_invalid,
           contract_type NOT IN ('CDI', 'CDD', 'MIS', 'STAGE', 'ALTERNANCE', 'FREELANCE') AS contract_unknown,
           salary_min <= 0 OR salary_max <= 0 OR salary_min > salary_max AS salary_invalid,
           employer_id IS NOT NULL AND employer_id NOT IN (SELECT employer_id FROM employers) AS employer_unknown,
           offer_id IN (
               SELECT offer_id
               FROM (SELECT offer_id, unnest(offices).town_code AS town_code FROM current_offers)
               ANTI JOIN towns USING (town_code)
               WHERE town_code IS NOT NULL) AS town_unknown
    FROM current_offers
)
SELECT source, check_name, count(*) AS n_offers, count(*) FILTER (failed) AS n_failed
FROM checked UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(* EXCLUDE source)))
GROUP BY ALL
