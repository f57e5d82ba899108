-- uses: current_offers, vacancy_lifetimes
WITH seen AS (
    SELECT coalesce(e.sector, 'unknown') AS sector, floor(days_online)::BIGINT AS days, ended_at IS NOT NULL AS closed
    FROM vacancy_lifetimes v JOIN current_offers o ON o.offer_id = v.vacancy_id LEFT JOIN employers e USING (employer_id)
), steps AS (
    SELECT sector, days, (SELECT count(*) FROM seen r WHERE r.sector = s.sector AND r.days >= s.days) AS n_at_risk,
           count(*) FILTER (closed) AS n_closed, count(*) FILTER (NOT closed) AS n_censored
    FROM seen s
    GROUP BY sector, days
)
SELECT *, product(1 - n_closed / n_at_risk) OVER so_far AS share_open,
       share_open * sqrt(sum(n_closed / n_at_risk / greatest(n_at_risk - n_closed, 1)) OVER so_far) AS std_error
FROM steps
WINDOW so_far AS (PARTITION BY sector ORDER BY days)
