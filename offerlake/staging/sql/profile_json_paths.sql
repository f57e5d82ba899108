-- uses: parsed_lines
WITH RECURSIVE nodes AS (
    SELECT line_id, source, dt, '$' AS path, doc::JSON AS node FROM parsed_lines WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT line_id, source, dt, path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(if(json_type(node) = 'OBJECT', node -> '$.*', node -> '$[*]'))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT source, path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
       count(*) AS n_values, count(DISTINCT line_id) AS n_lines, min(dt) AS first_dt, max(dt) AS last_dt
FROM nodes
WHERE path <> '$'
GROUP BY ALL
