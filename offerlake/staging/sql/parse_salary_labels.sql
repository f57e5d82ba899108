-- uses: parsed_lines
WITH labels AS (
    SELECT line_id, doc ->> '$.salaire.libelle' AS label,
           regexp_extract(
               regexp_replace(lower(trim(label, ' ')), ' +', ' ', 'g'),
               '^(annuel|mensuel|horaire) de (\d+(?:[.,]\d+)?)(?: à (\d+(?:[.,]\d+)?))? euros(?: sur (\d\d?) mois)?$',
               ['unit', 'a', 'b', 'months']) AS parts
    FROM parsed_lines
    WHERE source = 'range' AND json_type(doc, '$.salaire.libelle') = 'VARCHAR'
), amounts AS (
    SELECT *, try_cast(replace(parts.a, ',', '.') AS DOUBLE) AS a, try_cast(replace(parts.b, ',', '.') AS DOUBLE) AS b,
           CASE parts.unit WHEN 'annuel' THEN 1 WHEN 'mensuel' THEN coalesce(try_cast(parts.months AS INT), 12)
                           WHEN 'horaire' THEN 1820 END AS factor
    FROM labels
)
SELECT line_id, label,
       CASE parts.unit WHEN 'annuel' THEN 'year' WHEN 'mensuel' THEN 'month' WHEN 'horaire' THEN 'hour' END
           AS pay_period,
       least(a, b) * factor AS yearly_min, greatest(a, b) * factor AS yearly_max
FROM amounts
