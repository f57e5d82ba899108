-- uses: audited_searches
SELECT source, dt, keyword,
       last(search_id ORDER BY run_at, search_id) FILTER (complete AND n_fetched > 0) AS search_id,
       coalesce(last(n_fetched ORDER BY run_at, s.search_id) FILTER (complete AND n_fetched > 0), 0) AS n_offers,
       count(*) AS n_searches, count(*) FILTER (NOT complete) AS n_rejected
FROM (SELECT *, ending IN ('done', 'empty') AND coalesce(advertised <= n_fetched, true) AS complete
    FROM audited_searches) s
GROUP BY source, dt, keyword
