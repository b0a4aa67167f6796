WITH gaps AS (
    SELECT *, date_posted - lag(date_posted) OVER (
        PARTITION BY company_id, title_form, job_location ORDER BY date_posted) AS gap
    FROM (SELECT *, trim(regexp_replace(lower(job_title), ' +', ' ', 'g'), ' ') AS title_form FROM cleaned)
    WHERE company_id IS NOT NULL AND job_title <> 'Unknown'
),
bursts AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (
        PARTITION BY company_id, title_form, job_location ORDER BY date_posted) AS burst
    FROM gaps
)
SELECT company_id, title_form, job_location, min(date_posted) AS first_date, max(date_posted) AS last_date,
       count(*) AS postings, count(DISTINCT job_via) AS channels
FROM bursts
GROUP BY company_id, title_form, job_location, burst
HAVING channels > 1
