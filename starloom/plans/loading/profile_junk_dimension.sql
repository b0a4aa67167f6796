SELECT DISTINCT
    dense_rank() OVER (ORDER BY profile) AS job_profile_key,
    salary_rate,
    job_work_from_home AS work_from_home_flag,
    if(job_work_from_home, 'Work from home mentioned', 'Work from home not mentioned') AS work_from_home_description,
    job_health_insurance AS health_insurance_flag,
    if(job_health_insurance, 'Health insurance mentioned', 'Health insurance not mentioned')
        AS health_insurance_description,
    job_no_degree_mention AS no_degree_mention_flag,
    if(job_no_degree_mention, 'No degree mention', 'Degree mention or unknown') AS no_degree_mention_description,
    job_schedule_type
FROM filled
