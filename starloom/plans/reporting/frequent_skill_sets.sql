WITH RECURSIVE subsets AS (
    SELECT job_id, [skill_id] AS skill_keys FROM catalogued_links
    UNION ALL
    SELECT job_id, list_append(skill_keys, skill_id)
    FROM subsets JOIN catalogued_links USING (job_id)
    WHERE len(skill_keys) < 4 AND skill_id > skill_keys[-1]
),
everyone AS (SELECT count(DISTINCT job_id) FROM catalogued_links)
SELECT skill_keys, len(skill_keys)::INT AS set_size, count(*) AS jobs, count(*) / (FROM everyone) AS support
FROM subsets
GROUP BY skill_keys
HAVING 200 * count(*) >= (FROM everyone)
