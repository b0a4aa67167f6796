SELECT company_id AS company_key, count(*) AS job_count FROM loaded GROUP BY ALL ORDER BY job_count DESC
