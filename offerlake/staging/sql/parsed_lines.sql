-- Each raw line with its JSON if valid, its id if a non-empty string, and its times if well-formed.
WITH lines AS MATERIALIZED (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM raw_lines)
SELECT *,
       if(json_type(doc, '$.id') = 'VARCHAR', nullif(doc ->> '$.id', ''), NULL) AS offer_ref,
       if(regexp_full_match(doc ->> '$.dateCreation', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
          try_strptime(doc ->> '$.dateCreation', '%Y-%m-%dT%H:%M:%SZ'), NULL) AS created_at,
       if(json_type(doc, '$.published_at_timestamp') LIKE '%BIGINT',
          try_cast(doc ->> '$.published_at_timestamp' AS BIGINT), NULL) AS published_epoch
FROM lines
