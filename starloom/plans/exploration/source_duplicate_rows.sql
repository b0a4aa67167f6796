SELECT * FROM (SELECT * EXCLUDE (job_id), count(*) AS row_count FROM job_postings GROUP BY ALL)
WHERE row_count > 1
ORDER BY job_posted_date DESC NULLS FIRST
