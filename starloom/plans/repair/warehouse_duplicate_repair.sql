SELECT job_key, job_id, company_id, date_posted, original_posting, count(skill_id) AS skill_count
FROM cleaned LEFT JOIN links USING (job_id)
GROUP BY ALL
