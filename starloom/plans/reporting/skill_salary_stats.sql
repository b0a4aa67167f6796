SELECT skill_id AS skill_key, coalesce(skills, 'Unknown') AS skill_name,
       count(job_id) AS postings,
       count(salary_year_avg) AS salaried_postings,
       sum(salary_year_avg)::DOUBLE / nullif(count(salary_year_avg), 0) AS avg_year_salary,
       median(salary_year_avg::DOUBLE) AS median_year_salary
FROM skill_catalog LEFT JOIN (FROM originals JOIN links USING (job_id)) USING (skill_id)
GROUP BY ALL
