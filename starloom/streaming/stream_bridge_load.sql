SELECT DISTINCT job_id, date_key, skill_id AS skill_key FROM loaded JOIN links USING (job_id)
