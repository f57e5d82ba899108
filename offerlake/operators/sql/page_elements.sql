-- Every element in the list of offers of every call.
-- uses: classified_calls
SELECT *,
       if(json_type(offer, '$.id') = 'VARCHAR', offer ->> '$.id', NULL) AS offer_ref,
       if(json_type(offer) = 'OBJECT', len(json_keys(offer)), NULL)::INT AS n_fields
FROM (
    SELECT response_id, source, search_id, page_no, status, is_answer, outcome,
           (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS offer
    FROM classified_calls
)
