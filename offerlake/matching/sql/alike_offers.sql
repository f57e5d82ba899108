-- Every ordered pair of offers that are postings of the same job.
-- uses: current_offers
SELECT a.offer_id, a.source, b.offer_id AS other_id, b.source AS other_source,
       abs(epoch_us(a.created_at) - epoch_us(b.created_at)) AS gap
FROM current_offers a JOIN current_offers b USING (employer_id, title_words)
WHERE len(title_words) > 0 AND gap <= 168 * 3600e6
  AND list_has_any(list_transform(a.offices, lambda o: o.town_code), list_transform(b.offices, lambda o: o.town_code))
