SELECT links.skill_id AS skill_key,
       count(*) AS links_before,
       count(*) FILTER (loaded.job_id <> kept_job_id) AS links_deleted,
       links_before - links_deleted AS links_after,
       count(*) FILTER (survivor.job_id IS NULL) AS links_lost
FROM loaded
JOIN links ON links.job_id = loaded.job_id
LEFT JOIN links AS survivor ON survivor.job_id = kept_job_id AND survivor.skill_id = links.skill_id
GROUP BY links.skill_id
