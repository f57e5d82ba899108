-- uses: parsed_lines
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source, dt) AS n_objects FROM parsed_lines WHERE json_type(doc) = 'OBJECT'
), shapes AS (
    SELECT source, dt, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind FROM objects)
    WHERE kind <> 'NULL'
    GROUP BY ALL
    HAVING 4 * count(*) >= max(n_objects)
), days AS (
    SELECT source, dt, lag(dt) OVER (PARTITION BY source ORDER BY dt) AS previous_dt
    FROM (SELECT DISTINCT source, dt FROM objects)
    QUALIFY previous_dt IS NOT NULL
), later AS (
    SELECT d.source, d.dt, field_name, json_type, previous_dt FROM days d JOIN shapes s USING (source, dt)
), earlier AS (
    SELECT d.source, d.dt, field_name, json_type, previous_dt
    FROM days d JOIN shapes s ON s.source = d.source AND s.dt = d.previous_dt
)
SELECT *, 'appeared' AS drift FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'vanished' FROM (FROM earlier EXCEPT FROM later)
