SELECT bucket, count(job_id) AS row_count, min(job_posted_date) AS min_date, max(job_posted_date) AS max_date
FROM unnest(['missing', 'before', 'inside', 'rest_of_last_day', 'after', 'all']) AS buckets(bucket)
LEFT JOIN job_postings ON bucket IN ('all', CASE
    WHEN job_posted_date IS NULL THEN 'missing'
    WHEN job_posted_date < TIMESTAMP '2023-01-01' THEN 'before'
    WHEN job_posted_date <= TIMESTAMP '2023-12-31' THEN 'inside'
    WHEN job_posted_date < TIMESTAMP '2024-01-01' THEN 'rest_of_last_day'
    ELSE 'after' END)
GROUP BY bucket
