SELECT count(*) AS total_jobs,
       count(salary_year_avg) AS jobs_with_year_salary,
       ((20000 * jobs_with_year_salary + total_jobs) // nullif(2 * total_jobs, 0) * 0.01)::DECIMAL(5, 2)
           AS pct_jobs_with_year_salary,
       count(salary_hour_avg) AS jobs_with_hour_salary,
       ((20000 * jobs_with_hour_salary + total_jobs) // nullif(2 * total_jobs, 0) * 0.01)::DECIMAL(5, 2)
           AS pct_jobs_with_hour_salary
FROM cleaned
