-- uses: build_range_requests, build_paged_requests
SELECT search_id, page_no, 'GET' AS method,
       json_object('motsCles', keyword, 'minCreationDate', min_creation_date, 'maxCreationDate', max_creation_date,
                   'range', row_range)::VARCHAR AS query,
       NULL AS request_body
FROM build_range_requests
UNION ALL
SELECT search_id, page_no, 'POST', NULL, request_body FROM build_paged_requests
