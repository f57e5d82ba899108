-- uses: current_offers
WITH RECURSIVE windows AS (
    SELECT epoch(date_trunc('month', created_at))::BIGINT AS lo,
           epoch(date_trunc('month', created_at) + INTERVAL 1 MONTH)::BIGINT - 1 AS hi,
           list(epoch(date_trunc('second', created_at))::BIGINT) AS seconds
    FROM current_offers
    WHERE source = 'range' AND created_at IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT half[1], half[2], list_filter(seconds, lambda s: s BETWEEN half[1] AND half[2])
    FROM (
        SELECT seconds, unnest([[lo, floor((lo + hi) / 2)::BIGINT], [floor((lo + hi) / 2)::BIGINT + 1, hi]]) AS half
        FROM windows
        WHERE len(seconds) > 150 AND lo < hi
    )
)
SELECT lo AS lo_epoch, hi AS hi_epoch, len(seconds) AS n_offers, len(seconds) > 150 AS over_limit
FROM windows
WHERE len(seconds) > 0 AND (len(seconds) <= 150 OR lo = hi)
