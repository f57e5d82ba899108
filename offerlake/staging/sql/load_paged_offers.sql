-- uses: parsed_lines
SELECT dt, offer_ref,
       if(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS title,
       if(json_type(doc, '$.organization.name') = 'VARCHAR', doc ->> '$.organization.name', NULL) AS employer_name,
       CASE WHEN json_type(doc, '$.workplace.remote') = 'VARCHAR' THEN doc ->> '$.workplace.remote'
            WHEN json_type(doc, '$.remote') = 'VARCHAR' THEN doc ->> '$.remote' END AS remote,
       published_epoch,
       if(json_type(doc, '$.salary.min') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(doc ->> '$.salary.min' AS DOUBLE), NULL) AS salary_min,
       if(json_type(doc, '$.offices') = 'ARRAY', json_array_length(doc, '$.offices'), NULL)::INT AS n_offices,
       coalesce(array_to_string(list_sort(list_distinct(list_transform(
           list_filter(json_extract(doc, '$.offices[*].country_code'), lambda code: json_type(code) = 'VARCHAR'),
           lambda code: code ->> '$'))), '|'), '') AS countries
FROM parsed_lines
WHERE source = 'paged' AND offer_ref IS NOT NULL
