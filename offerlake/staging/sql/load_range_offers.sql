-- uses: parsed_lines
SELECT dt, offer_ref,
       if(json_type(doc, '$.intitule') = 'VARCHAR', doc ->> '$.intitule', NULL) AS title,
       if(json_type(doc, '$.lieu.code') = 'VARCHAR', doc ->> '$.lieu.code', NULL) AS town_code,
       if(json_type(doc, '$.entreprise.nom') = 'VARCHAR', doc ->> '$.entreprise.nom', NULL) AS employer_name,
       if(json_type(doc, '$.contrat') = 'VARCHAR', doc ->> '$.contrat', NULL) AS contract_type,
       created_at,
       try_cast(regexp_extract(doc ->> '$.postes', '^\d{1,9}$') AS INT) AS n_posts,
       coalesce(array_to_string(list_transform(
           list_filter(json_extract(doc, '$.competences[*].libelle'), lambda label: json_type(label) = 'VARCHAR'),
           lambda label: label ->> '$'), '|'), '') AS skills
FROM parsed_lines
WHERE source = 'range' AND offer_ref IS NOT NULL
