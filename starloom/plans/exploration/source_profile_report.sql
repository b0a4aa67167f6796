SELECT 'rows' AS metric, 'job_postings' AS subject, count(*) AS value FROM job_postings
UNION ALL SELECT 'rows', 'companies', count(*) FROM companies
UNION ALL SELECT 'rows', 'skill_catalog', count(*) FROM skill_catalog
UNION ALL SELECT 'rows', 'job_skills', count(*) FROM job_skills
UNION ALL SELECT 'nulls', * FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (job_id, company_id, job_posted_date, salary_year_avg,
                                                   salary_hour_avg)))
        FROM job_postings
    ) ON COLUMNS(*)
)
UNION ALL SELECT 'distinct', * FROM (
    UNPIVOT (SELECT count(DISTINCT COLUMNS('title|country|location|via')) FROM job_postings) ON COLUMNS(*)
)
UNION ALL SELECT 'combinations', 'location', count(DISTINCT (job_country, search_location, job_location))
FROM job_postings
UNION ALL SELECT 'combinations', 'profile', count(DISTINCT (
    salary_rate, job_work_from_home, job_health_insurance, job_no_degree_mention, job_schedule_type))
FROM job_postings
UNION ALL SELECT 'duplicate_groups', 'job_id', count(*)
FROM (SELECT job_id FROM job_postings GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_groups', 'other_columns', count(*)
FROM (SELECT * EXCLUDE (job_id), count(*) AS n FROM job_postings GROUP BY ALL) WHERE n > 1
