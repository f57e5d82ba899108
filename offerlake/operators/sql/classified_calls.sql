-- Each distinct call with its list of offers, its outcome, and whether it is its page's last.
WITH parsed AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM responses
), parts AS (
    SELECT * EXCLUDE (body, doc),
           if(source = 'range', json_type(doc), json_type(doc, '$.results[0]')) AS envelope_type,
           if(source = 'range', doc -> '$.resultats[*]', doc -> '$.results[0].hits[*]') AS elements,
           regexp_extract(content_range, '(\d+)-(\d+)/(\d+)', ['first', 'last', 'total']) AS header,
           if(json_type(doc, '$.results[0].nbPages') LIKE '%BIGINT',
              try_cast(doc ->> '$.results[0].nbPages' AS BIGINT), NULL) AS n_pages,
           if(json_type(doc, '$.results[0].nbHits') LIKE '%BIGINT',
              try_cast(doc ->> '$.results[0].nbHits' AS BIGINT), NULL) AS n_hits
    FROM parsed
)
SELECT *,
       CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
            WHEN source = 'range' AND status = 204 THEN 'empty'
            WHEN envelope_type IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN len(elements) = 0 THEN 'empty'
            WHEN page_no = 0 AND source = 'range' AND coalesce(header.total, '') = '' THEN 'malformed'
            WHEN page_no = 0 AND source = 'paged' AND n_pages IS NULL THEN 'malformed'
            WHEN source = 'range' AND coalesce(content_range, '') = '' THEN 'headerless'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', len(elements), 0)::INT AS n_offers,
       if(outcome = 'ok', if(source = 'range', try_cast(header.total AS BIGINT), n_hits), NULL) AS total,
       response_id = max(response_id) OVER (PARTITION BY search_id, page_no) AS is_answer
FROM parts
