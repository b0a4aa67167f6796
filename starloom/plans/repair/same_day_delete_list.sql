SELECT job_id, company_id, date_posted, kept_job_id, count(*) OVER (PARTITION BY advert, date_posted) AS occurrences
FROM loaded
QUALIFY job_id <> kept_job_id
