-- uses: parsed_lines
WITH lines AS (
    SELECT *, list_transform(
        if(source = 'range', ['$.intitule', '$.entreprise.nom', '$.lieu.ville', '$.contrat'],
                             ['$.name', '$.organization.name', '$.offices[0].city', '$.contract_type']),
        lambda path: if(json_type(doc, path) = 'VARCHAR', nullif(trim(doc ->> path, ' '), ''), NULL)) AS texts
    FROM parsed_lines
    WHERE offer_ref IS NOT NULL
)
SELECT source, offer_ref, min(dt) OVER offer AS first_dt, max(dt) OVER offer AS last_dt, count(*) OVER offer AS n_lines,
       texts[1] AS title, texts[2] AS employer_name, texts[3] AS city, upper(texts[4]) AS contract_type,
       CASE WHEN source = 'range' THEN epoch(created_at)::BIGINT
            WHEN published_epoch BETWEEN 1 AND 9999999999 THEN published_epoch END AS published_epoch
FROM lines
WINDOW offer AS (PARTITION BY source, offer_ref)
QUALIFY row_number() OVER (PARTITION BY source, offer_ref ORDER BY dt DESC, line_id DESC) = 1
