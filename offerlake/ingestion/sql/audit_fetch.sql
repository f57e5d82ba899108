-- uses: audited_searches
SELECT search_id, source, pages_planned, pages_kept, ending, n_fetched, advertised, advertised - n_fetched AS missing
FROM audited_searches
