SELECT foreign_key, checked_rows, orphan_rows
FROM (
    UNPIVOT (
        SELECT count(*) AS checked_rows,
               count(*) FILTER ((company_id IN (SELECT company_id FROM companies)) IS NOT TRUE) AS company_key,
               count(*) FILTER (year(date_posted) <> 2023) AS date_key,
               count(*) FILTER (title NOT IN (SELECT title FROM filled)) AS job_title_key,
               count(*) FILTER (place NOT IN (SELECT place FROM filled)) AS location_key,
               count(*) FILTER (profile NOT IN (SELECT profile FROM filled)) AS job_profile_key,
               count(*) FILTER (job_via NOT IN (SELECT job_via FROM filled)) AS job_via_key
        FROM delivered
    ) ON COLUMNS('_key') INTO NAME foreign_key VALUE orphan_rows
)
