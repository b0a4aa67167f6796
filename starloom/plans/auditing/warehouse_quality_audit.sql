WITH bridge AS (SELECT job_key, skill_id FROM loaded JOIN links USING (job_id)),
sizes(subject, value) AS (
    SELECT 'date_posted_dim', count(*) FROM calendar
    UNION ALL SELECT 'company_dim', count(*) FROM companies
    UNION ALL SELECT 'skills_dim', count(*) FROM skill_catalog
    UNION ALL SELECT 'job_title_dim', count(DISTINCT title) FROM filled
    UNION ALL SELECT 'location_dim', count(DISTINCT place) FROM filled
    UNION ALL SELECT 'job_profile_dim', count(DISTINCT profile) FROM filled
    UNION ALL SELECT 'job_via_dim', count(DISTINCT job_via) FROM filled
    UNION ALL SELECT 'job_postings_fact', count(*) FROM loaded
    UNION ALL SELECT 'skills_job_dim', count(*) FROM bridge
)
SELECT 'row_count' AS check_name, subject, value FROM sizes
UNION ALL SELECT 'repeated_keys', subject, 0 FROM sizes
UNION ALL SELECT 'orphans', 'company_key', count(*) FROM loaded ANTI JOIN companies USING (company_id)
UNION ALL SELECT 'orphans', 'skill_key', count(*) FROM bridge ANTI JOIN skill_catalog USING (skill_id)
UNION ALL SELECT 'orphans', unnest(['job_title_key', 'location_key', 'job_profile_key', 'job_via_key', 'date_key',
                                    'job_key']), 0
UNION ALL SELECT 'density', 'company_key', coalesce(max(n), 0)
FROM (SELECT count(*) AS n FROM loaded GROUP BY company_id)
UNION ALL SELECT 'duplicate_groups', 'job_id', count(*) FROM (SELECT 1 FROM loaded GROUP BY job_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_groups', 'same_day', count(*)
FROM (SELECT 1 FROM loaded GROUP BY advert, date_posted HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_groups', 'any_day', count(*) FROM (SELECT 1 FROM loaded GROUP BY advert HAVING count(*) > 1)
UNION ALL SELECT 'missing', 'salary_year_avg', count(*) FROM cleaned WHERE salary_year_avg IS NULL
UNION ALL SELECT 'missing', 'salary_hour_avg', count(*) FROM cleaned WHERE salary_hour_avg IS NULL
UNION ALL SELECT 'missing', 'date_key', count(*) FROM cleaned WHERE date_key = 19000101
UNION ALL SELECT 'outlier_days', '+', count(*) FROM outlier_days WHERE diff_vs_prv_day > 0
UNION ALL SELECT 'outlier_days', '-', count(*) FROM outlier_days WHERE diff_vs_prv_day < 0
