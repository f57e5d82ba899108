-- Counts every run of one to five words, without shards.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), placed AS (
    SELECT lang, piece, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT row_number() OVER () AS piece, * FROM pieces)
), starts AS (
    SELECT lang, list(word) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM placed
), frequent AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM starts, range(1, 6) AS sizes(size) WHERE size <= len(ahead) GROUP BY ALL HAVING f >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), absorbed AS (
    SELECT lang, words[first:last] AS words, f
    FROM frequent, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut
    FROM frequent ANTI JOIN absorbed USING (lang, words, f)
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r, n,
           (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
