SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'job_postings' AS table_name, job_id::VARCHAR AS key_value FROM job_postings
    UNION ALL SELECT 'companies', company_id::VARCHAR FROM companies
    UNION ALL SELECT 'skill_catalog', skill_id::VARCHAR FROM skill_catalog
    UNION ALL SELECT 'job_skills', concat(job_id, '/', skill_id) FROM job_skills
    UNION ALL SELECT 'posting_feed', delivery_id::VARCHAR FROM posting_feed
    UNION ALL SELECT 'company_changes', change_id::VARCHAR FROM company_changes
)
GROUP BY ALL
HAVING row_count > 1
