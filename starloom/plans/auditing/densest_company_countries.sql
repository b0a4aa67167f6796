SELECT company_id AS company_key, job_country, count(*) AS job_count
FROM loaded
WHERE company_id = (
    SELECT company_id FROM loaded JOIN companies USING (company_id)
    GROUP BY ALL ORDER BY count(*) DESC, company_id LIMIT 1
)
GROUP BY ALL
ORDER BY job_count DESC
