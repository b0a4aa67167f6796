SELECT DISTINCT delivery_id, job_id, received_at, withdrawn, job_posted_date, received_at::DATE AS received_date,
       (received_date - job_posted_date::DATE)::INT AS lag_days
FROM posting_feed
