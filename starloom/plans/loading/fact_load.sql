SELECT job_key, job_id, company_id AS company_key, job_title_key, location_key, job_profile_key, job_via_key, date_key,
       salary_year_avg, salary_hour_avg
FROM loaded
JOIN (
    SELECT DISTINCT title, place, profile, job_via,
           dense_rank() OVER (ORDER BY title) AS job_title_key,
           dense_rank() OVER (ORDER BY place) AS location_key,
           dense_rank() OVER (ORDER BY profile) AS job_profile_key,
           dense_rank() OVER (ORDER BY job_via) AS job_via_key
    FROM filled
) USING (title, place, profile, job_via)
