-- uses: current_offers
WITH texts AS (
    SELECT offer_id, regexp_extract_all(concat_ws(' ', title, description), '[\p{L}\p{N}]+') AS words, len(words)
           AS length,
           count(*) OVER () AS n, avg(length) OVER () AS mean_length
    FROM current_offers
), postings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT *, count(*) AS tf FROM (SELECT * EXCLUDE words, lower(unnest(words)) AS word FROM texts) GROUP BY ALL)
), wishes AS (
    SELECT *, count(*) OVER (PARTITION BY seeker_id) AS n_words
    FROM (SELECT DISTINCT seeker_id, lower(unnest(regexp_extract_all(wish, '[\p{L}\p{N}]+'))) AS word FROM seekers)
), scored AS (
    SELECT seeker_id, offer_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean_length)))
               AS score
    FROM wishes JOIN postings USING (word)
    GROUP BY seeker_id, offer_id, n_words
    HAVING count(*) = n_words
)
SELECT seeker_id, (row_number() OVER (PARTITION BY seeker_id ORDER BY round(score, 6) DESC, offer_id))::INT AS rank_no,
       offer_id, score
FROM scored
QUALIFY rank_no <= 10
