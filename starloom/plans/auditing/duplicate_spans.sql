SELECT advert.*, len(days) AS job_count, days[1] AS min_date, days[-1] AS max_date,
       (max_date - min_date)::INT AS date_range
FROM (SELECT advert, list(date_posted ORDER BY date_posted) AS days FROM loaded GROUP BY ALL)
WHERE len(days) > 1
