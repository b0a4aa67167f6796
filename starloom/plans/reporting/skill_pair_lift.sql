WITH counted AS (SELECT *, count(*) OVER (PARTITION BY skill_id) AS jobs FROM catalogued_links)
SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, count(*) AS jobs_both, a.jobs AS jobs_a, b.jobs AS jobs_b,
       count(*) * (SELECT count(DISTINCT job_id) FROM catalogued_links) / (a.jobs * b.jobs) AS lift
FROM counted AS a JOIN counted AS b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
GROUP BY a.skill_id, b.skill_id, a.jobs, b.jobs
