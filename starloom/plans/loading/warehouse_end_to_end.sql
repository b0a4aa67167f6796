WITH repaired AS (SELECT * FROM accepted WHERE job_id = kept_job_id),
dimensions(table_name, members) AS (
    SELECT 'date_posted_dim', count(*) FROM calendar
    UNION ALL SELECT 'company_dim', count(*) FROM companies
    UNION ALL SELECT 'skills_dim', count(*) FROM skill_catalog
    UNION ALL SELECT 'job_title_dim', count(DISTINCT title) FROM filled WHERE length(job_title_short) <= 255
    UNION ALL SELECT 'location_dim', count(DISTINCT place) FROM filled
    UNION ALL SELECT 'job_profile_dim', count(DISTINCT profile) FROM filled
    UNION ALL SELECT 'job_via_dim', count(DISTINCT job_via) FROM filled
)
SELECT table_name, members AS rows_loaded, members AS rows_published, 0::BIGINT AS reposts FROM dimensions
UNION ALL
SELECT 'job_postings_fact', (SELECT count(*) FROM accepted), count(*), count(*) FILTER (NOT original_posting)
FROM repaired
UNION ALL
SELECT 'skills_job_dim', (SELECT count(*) FROM accepted JOIN catalogued_links USING (job_id)), count(*), 0
FROM repaired JOIN catalogued_links USING (job_id)
