SELECT row_number() OVER (ORDER BY job_key) AS job_key, job_id, date_posted, advert.*,
       coalesce(name, 'Unknown') AS company_name,
       coalesce(skill_keys, []) AS skill_keys
FROM accepted
JOIN companies USING (company_id)
LEFT JOIN (SELECT job_id, list(skill_id ORDER BY skill_id) AS skill_keys FROM catalogued_links GROUP BY ALL)
    USING (job_id)
