-- uses: parsed_lines
SELECT source, dt,
       CASE WHEN regexp_full_match(payload, '[ \t]*') THEN 'blank' WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(doc, '$.id'), 'NULL') = 'NULL' THEN 'no_id' ELSE 'bad_id' END AS reason,
       payload
FROM parsed_lines
WHERE offer_ref IS NULL
