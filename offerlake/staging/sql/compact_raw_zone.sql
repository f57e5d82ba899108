WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY source, dt, payload) = 1 AND NOT regexp_full_match(payload, '[ \t]*')
           AS kept
    FROM raw_lines
)
SELECT source, date_trunc('month', dt)::DATE AS month_start, count(DISTINCT dt)::INT AS n_days, count(*) AS lines_in,
       count(*) FILTER (kept) AS lines_out, coalesce(sum(strlen(payload)) FILTER (kept), 0)::BIGINT AS bytes_out
FROM lines
GROUP BY ALL
