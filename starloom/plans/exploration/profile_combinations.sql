SELECT *, row_number() OVER (ORDER BY salary_rate, job_work_from_home, job_health_insurance, job_no_degree_mention,
                                      job_schedule_type) AS rn
FROM (SELECT DISTINCT salary_rate, job_work_from_home, job_health_insurance, job_no_degree_mention, job_schedule_type
      FROM job_postings)
