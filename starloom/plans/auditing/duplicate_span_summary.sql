SELECT min(span)::INT AS min_days,
       max(span)::INT AS max_days,
       ((2 * sum(span) + count(*)) // (2 * count(*)))::INT AS avg_days,
       quantile_cont(span::DOUBLE, 0.25) AS iqr_25,
       quantile_cont(span::DOUBLE, 0.75) AS iqr_75
FROM (SELECT max(date_posted) - min(date_posted) AS span FROM loaded GROUP BY advert HAVING count(*) > 1)
