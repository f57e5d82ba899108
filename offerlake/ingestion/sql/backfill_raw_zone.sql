-- uses: landed_offers
SELECT source, dt, CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'kept' ELSE 'replaced' END AS outcome,
       coalesce(old.n, 0) AS lines_before, coalesce(new.n, old.n) AS lines_after
FROM (SELECT source, dt, count(*) AS n FROM raw_lines GROUP BY ALL) AS old
FULL JOIN (SELECT source, dt, count(*) AS n FROM landed_offers GROUP BY ALL) AS new USING (source, dt)
