SELECT job_id, skill_id, CASE WHEN was AND will_be THEN 'keep' WHEN was THEN 'delete' ELSE 'insert' END AS action
FROM (SELECT *, true AS was FROM links SEMI JOIN posting_feed USING (job_id))
FULL JOIN (
    SELECT DISTINCT job_id, skill_id, true AS will_be
    FROM latest_deliveries JOIN feed_skills USING (delivery_id)
    WHERE NOT withdrawn
) USING (job_id, skill_id)
