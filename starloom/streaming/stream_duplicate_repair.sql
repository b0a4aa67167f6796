SELECT max(job_id) FILTER (original_posting) AS original_job_id, company_id, job_title,
       min(date_posted) AS first_date, max(date_posted) AS last_date,
       count(DISTINCT date_posted) - 1 AS reposts, count(*) - count(DISTINCT date_posted) AS same_day_copies
FROM loaded
GROUP BY advert, company_id, job_title
