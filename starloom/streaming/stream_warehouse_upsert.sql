SELECT row_number() OVER (ORDER BY job_key) AS job_key, job_id, delivery_id, date_posted, advert.*
FROM merged
WHERE delivery_id IS NOT NULL
