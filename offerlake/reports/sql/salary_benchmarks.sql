-- uses: current_offers
SELECT coalesce(occupation_code, 'unknown') AS occupation_code,
       coalesce(upper(trim(contract_type, ' ')), 'unknown') AS contract_type, count(*) AS n_offers,
       quantile_cont(yearly_pay, 0.25) AS p25, quantile_cont(yearly_pay, 0.5) AS p50, quantile_cont(yearly_pay, 0.75)
           AS p75
FROM current_offers
WHERE yearly_pay IS NOT NULL
GROUP BY 1, 2
