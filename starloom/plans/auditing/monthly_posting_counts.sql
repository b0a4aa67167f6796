SELECT month(date_posted)::INT AS month, count(*) AS postings FROM cleaned GROUP BY ALL ORDER BY month
