-- Each offer's latest version, with its tidy skills, title words and yearly pay.
SELECT *,
       list_sort(list_distinct(list_filter(
           list_transform(coalesce(skills, []), lambda s: lower(trim(s, ' '))), lambda s: s <> ''))) AS skill_set,
       list_sort(list_distinct(list_transform(
           regexp_extract_all(coalesce(title, ''), '[\p{L}\p{N}]{2,}'), lambda w: lower(w)))) AS title_words,
       list_avg(list_filter([salary_min, salary_max], lambda amount: amount > 0))
           * CASE salary_period WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'hour' THEN 1820 END AS yearly_pay
FROM offers
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY updated_at DESC, record_id DESC) = 1
