WITH deliveries AS (
    SELECT *, lag(withdrawn) OVER history AS after_withdrawal, lead(delivery_id) OVER history IS NULL AS is_latest
    FROM (SELECT DISTINCT * FROM posting_feed)
    WINDOW history AS (PARTITION BY job_id ORDER BY received_at, delivery_id)
)
SELECT job_id,
       min(job_posted_date) AS first_posted,
       count(*) FILTER (NOT withdrawn) AS updates,
       max(received_at) FILTER (NOT withdrawn) AS last_updated,
       count(*) FILTER (after_withdrawal AND NOT withdrawn) > 0 AS came_back,
       max(received_at) FILTER (withdrawn AND is_latest) AS withdrawn_at,
       (withdrawn_at::DATE - first_posted::DATE)::INT AS days_open
FROM (FROM deliveries UNION ALL BY NAME FROM job_postings)
GROUP BY job_id
