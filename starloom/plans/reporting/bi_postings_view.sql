SELECT job_id, date_posted,
       concat(year(date_posted), '/Q', quarter(date_posted)) AS year_quartal,
       if(isodow(date_posted) > 5, 'Weekend', 'Weekday') AS weekend,
       coalesce(name, 'Unknown') AS company_name,
       title.*, job_country, job_location, job_via, job_schedule_type, job_work_from_home, salary_year_avg,
       salary_hour_avg, original_posting, coalesce(skill_names, []) AS skill_names
FROM cleaned
LEFT JOIN companies USING (company_id)
LEFT JOIN (
    SELECT job_id, list(coalesce(skills, 'Unknown') ORDER BY skill_id) AS skill_names
    FROM links JOIN skill_catalog USING (skill_id)
    GROUP BY ALL
) USING (job_id)
