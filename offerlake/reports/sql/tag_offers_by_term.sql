-- Both ends of a text, and both sides of each character that is no letter or digit, are marked with a control
-- character. A term that is marked in the same way then occurs only where nothing touches it.
-- uses: current_offers
WITH texts AS MATERIALIZED (
    SELECT offer_id, skill_set, unnest([true, false]) AS is_title,
           chr(1) || regexp_replace(lower(unnest([title, description])), '[^\p{L}\p{N}]', chr(1) || '\0' || chr(1), 'g')
               || chr(1) AS marked
    FROM current_offers
), terms AS MATERIALIZED (
    SELECT term, chr(1) || regexp_replace(lower(term), '[^\p{L}\p{N}]', chr(1) || '\0' || chr(1), 'g') || chr(1)
           AS marked
    FROM watch_terms
    WHERE term <> ''
)
SELECT offer_id, term, bool_or(is_title) AS in_title, bool_or(NOT is_title) AS in_description,
       list_contains(skill_set, lower(term)) AS in_skills
FROM texts JOIN terms ON contains(texts.marked, terms.marked)
GROUP BY ALL
