WITH judged_postings AS (
    SELECT 'job_postings' AS source_table, job_id, CASE
        WHEN job_posted_date IS NULL THEN 'missing_date'
        WHEN NOT in_window THEN 'outside_window'
        WHEN company_id IS NULL THEN 'missing_company'
        WHEN company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_company'
        WHEN length(job_title_short) > 255 THEN 'long_title' END AS reason
    FROM filled
),
judged_links AS (
    SELECT 'job_skills', job_id, CASE
        WHEN job_id NOT IN (SELECT job_id FROM job_postings) THEN 'unknown_job'
        WHEN job_id NOT IN (SELECT job_id FROM judged_postings WHERE reason IS NULL) THEN 'job_not_loaded'
        WHEN skill_id NOT IN (SELECT skill_id FROM skill_catalog) THEN 'unknown_skill' END
    FROM job_skills
)
SELECT *, count(*) AS row_count
FROM (FROM judged_postings UNION ALL FROM judged_links)
WHERE reason IS NOT NULL
GROUP BY ALL
