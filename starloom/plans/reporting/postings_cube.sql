SELECT job_country, job_title_short, concat(year(date_posted), '/Q', quarter(date_posted)) AS year_quartal,
       count(*) AS postings,
       count(*) FILTER (job_work_from_home) AS remote_postings,
       count(DISTINCT company_id) AS companies,
       sum(salary_year_avg)::DOUBLE / nullif(count(salary_year_avg), 0) AS avg_year_salary
FROM cleaned
GROUP BY CUBE (job_country, job_title_short, year_quartal)
HAVING postings > 0
