SELECT row_number() OVER (ORDER BY job_via) AS job_via_key, job_via FROM filled GROUP BY job_via
