WITH calls AS (
    SELECT *, row_number() OVER timeline AS n, lead(fetched_at) OVER timeline AS next_at
    FROM (SELECT DISTINCT response_id, search_id, source, fetched_at, status FROM responses)
    WINDOW timeline AS (PARTITION BY source ORDER BY fetched_at, response_id)
), failures AS (
    SELECT *, n - row_number() OVER (PARTITION BY source ORDER BY n) AS run FROM calls
    WHERE coalesce(status, 400) >= 400
)
SELECT first(response_id ORDER BY n) AS first_response_id, source, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, last(next_at ORDER BY n) AS recovered_at, count(*) AS n_calls,
       count(DISTINCT search_id) AS n_searches
FROM failures
GROUP BY source, run
HAVING count(*) >= 4
