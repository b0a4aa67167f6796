SELECT count(*) AS link_rows,
       count(*) FILTER (no_job) AS orphan_job,
       count(*) FILTER (no_skill) AS orphan_skill,
       count(*) FILTER (no_job AND no_skill) AS orphan_both,
       (SELECT count(DISTINCT job_id) FROM job_postings ANTI JOIN job_skills USING (job_id)) AS jobs_without_skills
FROM (
    SELECT job_id NOT IN (SELECT job_id FROM job_postings) AS no_job,
           skill_id NOT IN (SELECT skill_id FROM skill_catalog) AS no_skill
    FROM job_skills
)
