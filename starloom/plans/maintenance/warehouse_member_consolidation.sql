WITH RECURSIVE marks AS (
    SELECT company_id, 'name ' || trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS mark FROM companies
    WHERE mark NOT IN ('name ', 'name unknown', 'name undisclosed employer')
    UNION ALL
    SELECT company_id, 'link ' || link FROM companies WHERE link NOT IN ('', 'Unknown')
),
reached(company_id, other_id) AS (
    SELECT company_id, company_id FROM companies
    UNION
    SELECT there.company_id, other_id
    FROM reached JOIN marks here USING (company_id) JOIN marks there USING (mark)
    WHERE other_id < there.company_id
),
company_masters AS (SELECT company_id, min(other_id) AS company_key FROM reached GROUP BY ALL),
skill_masters AS (
    SELECT skill_id, IF(form NOT IN ('', 'unknown'), min(skill_id) OVER (PARTITION BY form), skill_id) AS skill_key
    FROM (SELECT skill_id, trim(regexp_replace(lower(skills), ' +', ' ', 'g'), ' ') AS form FROM skill_catalog)
),
rekeyed AS (
    SELECT row_number() OVER (ORDER BY job_key) AS job_key, job_id, date_posted,
           company_id AS source_company_id, company_key,
           (company_key, title, place, profile, job_via, salary_year_avg, salary_hour_avg) AS content
    FROM accepted JOIN company_masters USING (company_id)
),
skill_lists AS (
    SELECT job_id, list_sort(list(DISTINCT skill_key)) AS skill_keys
    FROM links JOIN skill_masters USING (skill_id) GROUP BY ALL
)
SELECT job_key, job_id, date_posted, source_company_id, company_key,
       coalesce(name, 'Unknown') AS company_name,
       date_posted = min(date_posted) OVER (PARTITION BY content) AS original_posting,
       coalesce(skill_keys, []) AS skill_keys
FROM rekeyed JOIN companies ON company_id = company_key LEFT JOIN skill_lists USING (job_id)
QUALIFY row_number() OVER (PARTITION BY content, date_posted ORDER BY job_id DESC, source_company_id) = 1
