-- The text is cut into string literals, empty objects and everything else, and put together again.
WITH cut AS (
    SELECT line_id, payload, json_valid(payload) AS valid,
           regexp_extract_all(payload, '"(?:[^"\\]|\\.)*"|\{\s*\}|[^"{]+|\{') AS pieces
    FROM raw_lines
)
SELECT line_id,
       if(valid, array_to_string(list_transform(pieces, lambda p: regexp_replace(p, '^\{\s*\}$', 'null')), ''), payload)
           AS cleaned,
       if(valid, len(list_filter(pieces, lambda p: regexp_full_match(p, '\{\s*\}'))), NULL)::INT AS n_replaced
FROM cut
