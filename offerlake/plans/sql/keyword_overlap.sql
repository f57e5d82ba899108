-- uses: keyword_finds
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS n FROM keyword_finds)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.offer = b.offer AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n, b.n
