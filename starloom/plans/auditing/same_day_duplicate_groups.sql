SELECT advert.*, date_posted, job_count
FROM (SELECT advert, date_posted, count(*) AS job_count FROM loaded GROUP BY ALL)
WHERE job_count > 1
