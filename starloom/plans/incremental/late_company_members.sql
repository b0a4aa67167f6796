SELECT company_id AS company_key, count(DISTINCT job_id) AS jobs, min(job_posted_date) AS first_posted,
       change_id IS NOT NULL AS resolved, coalesce(name, 'Unknown') AS company_name
FROM job_postings
ANTI JOIN companies USING (company_id)
LEFT JOIN latest_company_changes USING (company_id)
WHERE company_id IS NOT NULL
GROUP BY ALL
