SELECT table_name, count(n) AS members, count(*) FILTER (n = 0) AS unused_members, coalesce(max(n), 0) AS max_postings
FROM unnest(['company_dim', 'date_posted_dim', 'job_title_dim', 'location_dim', 'job_profile_dim', 'job_via_dim'])
    AS dimensions(table_name)
LEFT JOIN (
    SELECT 'company_dim' AS table_name, count(job_id) AS n
    FROM companies LEFT JOIN loaded USING (company_id) GROUP BY company_id
    UNION ALL SELECT 'date_posted_dim', count(job_id)
    FROM calendar LEFT JOIN loaded USING (date_posted) GROUP BY date_posted
    UNION ALL SELECT 'job_title_dim', count(job_id)
    FROM (SELECT DISTINCT title FROM filled) LEFT JOIN loaded USING (title) GROUP BY title
    UNION ALL SELECT 'location_dim', count(job_id)
    FROM (SELECT DISTINCT place FROM filled) LEFT JOIN loaded USING (place) GROUP BY place
    UNION ALL SELECT 'job_profile_dim', count(job_id)
    FROM (SELECT DISTINCT profile FROM filled) LEFT JOIN loaded USING (profile) GROUP BY profile
    UNION ALL SELECT 'job_via_dim', count(job_id)
    FROM (SELECT DISTINCT job_via FROM filled) LEFT JOIN loaded USING (job_via) GROUP BY job_via
) USING (table_name)
GROUP BY table_name
