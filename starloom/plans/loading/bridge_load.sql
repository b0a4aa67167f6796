SELECT row_number() OVER (ORDER BY job_key, skill_id) AS skills_job_key,
       job_key, skill_id AS skill_key, job_id, date_key
FROM loaded JOIN links USING (job_id)
