-- uses: parsed_lines
SELECT source, offer_ref, min(dt) AS first_dt FROM parsed_lines WHERE offer_ref IS NOT NULL GROUP BY ALL
