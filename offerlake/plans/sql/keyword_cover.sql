-- uses: keyword_finds
WITH RECURSIVE finders AS MATERIALIZED (
    SELECT keyword, list(keyword) OVER (PARTITION BY offer) AS keywords FROM keyword_finds
), picks AS (
    SELECT 0 AS pick_no, NULL::VARCHAR AS keyword, 0::BIGINT AS n_new, 0::BIGINT AS n_covered, []::VARCHAR[] AS picked
    UNION ALL
    SELECT pick_no + 1, keyword, n_new, n_covered + n_new, list_append(picked, keyword)
    FROM (
        SELECT p.pick_no, p.n_covered, p.picked, f.keyword, count(*) AS n_new
        FROM picks p JOIN finders f ON NOT list_has_any(f.keywords, p.picked)
        WHERE p.pick_no < 20
        GROUP BY ALL
        ORDER BY count(*) DESC, f.keyword
        LIMIT 1
    )
)
SELECT pick_no, keyword, n_new, n_covered FROM picks WHERE pick_no > 0
