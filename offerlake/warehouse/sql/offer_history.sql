WITH states AS (
    SELECT *, struct_pack(title, contract_type, salary_min, salary_max) AS state
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY offer_id, updated_at ORDER BY record_id DESC) = 1
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY offer_id ORDER BY updated_at)
)
SELECT offer_id, (row_number() OVER life)::INT AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER life AS valid_to, title, contract_type, salary_min, salary_max
FROM changes
WINDOW life AS (PARTITION BY offer_id ORDER BY updated_at)
