-- Waves end before the pages 1, 64, 4,096 and so on. A chunk has a page for every four searches, and the first run
-- may request the pages of five full chunks.
-- uses: planned_pages
WITH pages AS (
    SELECT *, if(page_no = 0, 0, (length(bin(page_no)) + 5) // 6) AS wave FROM planned_pages
), stops AS (
    SELECT search_id, wave FROM pages WHERE wave > 0
    GROUP BY ALL HAVING NOT bool_or(outcome = 'ok') OR bool_or(outcome = 'empty')
), pacing AS (
    SELECT greatest((count(*) + 3) // 4, 1) AS chunk_pages FROM searches
), requested AS (
    SELECT *, (row_number() OVER (PARTITION BY wave ORDER BY search_id, page_no) - 1) // chunk_pages AS part
    FROM pages ANTI JOIN stops ON stops.search_id = pages.search_id AND stops.wave < pages.wave, pacing
)
SELECT search_id, page_no, (dense_rank() OVER chunks - 1)::INT AS chunk_no,
       if(count(*) OVER chunks <= 5 * chunk_pages, 1, 2) AS run_no, 1::BIGINT AS n_requests, response_id
FROM requested WINDOW chunks AS (ORDER BY wave, part)
