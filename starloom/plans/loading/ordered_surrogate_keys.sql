SELECT row_number() OVER (ORDER BY job_id, skill_id) AS surrogate_key, * FROM links
