-- Without job_key, which depends on what the warehouse held before.
WITH current_links AS (
    SELECT job_id, skill_id FROM links ANTI JOIN posting_feed USING (job_id)
    UNION SELECT job_id, skill_id FROM latest_deliveries JOIN feed_skills USING (delivery_id)
)
SELECT job_id, date_posted, advert.*, coalesce(name, 'Unknown') AS company_name, coalesce(skill_keys, []) AS skill_keys,
       date_posted = min(date_posted) OVER (PARTITION BY advert) AS original_posting
FROM merged
JOIN companies USING (company_id)
LEFT JOIN (
    SELECT job_id, list(skill_id ORDER BY skill_id) AS skill_keys
    FROM current_links SEMI JOIN skill_catalog USING (skill_id)
    GROUP BY ALL
) USING (job_id)
WHERE length(job_title_short) <= 255
QUALIFY job_id = max(job_id) OVER (PARTITION BY advert, date_posted)
