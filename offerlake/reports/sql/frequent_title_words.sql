-- uses: current_offers
SELECT word, count(*) AS n_offers, word IN (SELECT lower(term) FROM watch_terms) AS watched
FROM (SELECT unnest(title_words) AS word FROM current_offers)
GROUP BY word
HAVING 100 * count(*) >= (SELECT count(*) FROM current_offers)
