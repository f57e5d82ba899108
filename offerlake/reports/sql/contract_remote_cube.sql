-- uses: current_offers
WITH tidy AS (
    SELECT * REPLACE (coalesce(nullif(upper(trim(contract_type, ' ')), ''), 'unknown') AS contract_type,
                      coalesce(nullif(lower(trim(remote, ' ')), ''), 'unknown') AS remote)
    FROM current_offers
)
SELECT source, contract_type, remote, count(*) AS n_offers, count(DISTINCT employer_id) AS n_employers,
       avg(experience_years) AS avg_experience
FROM tidy
GROUP BY CUBE (source, contract_type, remote)
HAVING count(*) > 0
