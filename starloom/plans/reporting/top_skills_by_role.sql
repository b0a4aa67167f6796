SELECT job_title_short,
       (row_number() OVER (PARTITION BY job_title_short ORDER BY count(*) DESC, skill_id))::INT AS skill_rank,
       skill_id AS skill_key,
       coalesce(skills, 'Unknown') AS skill_name,
       count(*) AS postings,
       count(*) / role_postings AS share
FROM (SELECT *, count(*) OVER (PARTITION BY job_title_short) AS role_postings FROM originals)
JOIN links USING (job_id)
JOIN skill_catalog USING (skill_id)
GROUP BY job_title_short, role_postings, skill_id, skills
QUALIFY skill_rank <= 10
