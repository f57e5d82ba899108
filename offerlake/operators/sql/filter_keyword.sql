SELECT record_id, offer_id,
       regexp_matches(coalesce(title, ''), '(?i)(^|[^\p{L}\p{N}])data([^\p{L}\p{N}]|$)') AS in_title,
       regexp_matches(coalesce(description, ''), '(?i)(^|[^\p{L}\p{N}])data([^\p{L}\p{N}]|$)') AS in_description
FROM offers
WHERE in_title OR in_description
