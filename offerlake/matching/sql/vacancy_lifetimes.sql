-- uses: current_offers, cluster_duplicate_offers
WITH started AS (
    SELECT offer_id, vacancy_id, source, updated_at,
           coalesce(created_at, (SELECT min(v.updated_at) FROM offers v WHERE v.offer_id = o.offer_id)) AS started_at
    FROM current_offers o JOIN cluster_duplicate_offers USING (offer_id)
), closed AS (
    SELECT *, (SELECT min(c.closed_at) FROM closures c
               WHERE c.offer_id = s.offer_id AND c.closed_at >= greatest(s.started_at, s.updated_at)) AS ended_at
    FROM started s
), spans AS (
    SELECT *, coalesce(ended_at, greatest(started_at, TIMESTAMP '2024-03-04')) AS until,
           started_at > min(started_at) OVER (PARTITION BY vacancy_id, source) AS is_repost
    FROM closed
), moments AS (
    SELECT vacancy_id, sum(sum(change)) OVER onward AS n_online, lead(micros) OVER onward - micros AS length
    FROM (SELECT vacancy_id, epoch_us(unnest([started_at, until])) AS micros, unnest([1, -1]) AS change FROM spans)
    GROUP BY vacancy_id, micros
    WINDOW onward AS (PARTITION BY vacancy_id ORDER BY micros)
)
SELECT vacancy_id, count(*) AS n_offers, min(started_at) AS first_posted_at,
       if(count(ended_at) = count(*), max(ended_at), NULL) AS ended_at,
       (SELECT coalesce(sum(length), 0) FROM moments m WHERE m.vacancy_id = s.vacancy_id AND n_online > 0)::DOUBLE
           / 86400e6 AS days_online,
       count(*) FILTER (is_repost) AS n_reposts
FROM spans s
GROUP BY vacancy_id
