SELECT job_id, count(*) AS job_count FROM loaded GROUP BY ALL HAVING job_count > 1
