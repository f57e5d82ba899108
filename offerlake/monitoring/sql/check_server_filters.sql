-- uses: returned_offers
WITH facts AS (
    SELECT s.source, s.run_at::DATE - 1 AS dt,
           CASE WHEN s.source = 'range'
               AND regexp_full_match(offer ->> '$.dateCreation', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                    THEN epoch(try_strptime(offer ->> '$.dateCreation', '%Y-%m-%dT%H:%M:%SZ'))
                WHEN s.source = 'paged' AND json_type(offer, '$.published_at_timestamp') LIKE '%BIGINT'
                    THEN try_cast(offer ->> '$.published_at_timestamp' AS DOUBLE) END AS second,
           coalesce(list_contains(offer ->> '$.offices[*].country_code', 'FR'), false) AS in_country
    FROM returned_offers JOIN searches s USING (search_id)
    WHERE is_answer
)
SELECT source, dt, count(*) AS n_offers, count(*) FILTER (second IS NULL) AS n_undated,
       count(*) FILTER (second NOT BETWEEN epoch(dt) AND epoch(dt) + 86399) AS n_off_day,
       if(source = 'paged', count(*) FILTER (NOT in_country), NULL) AS n_off_country
FROM facts
GROUP BY source, dt
