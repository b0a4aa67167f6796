WITH mentions AS (
    SELECT skill_id, month(date_posted) AS month, 1 / count(*) OVER (PARTITION BY job_key) AS weight
    FROM originals JOIN catalogued_links USING (job_id)
)
SELECT skill_id AS skill_key, month::INT AS month, count(weight) AS postings,
       coalesce(sum(weight), 0) AS weighted_postings,
       coalesce(count(weight) / max(month_postings), 0) AS share,
       lag(share) OVER (PARTITION BY skill_id ORDER BY month) AS previous_share
FROM (SELECT skill_id, unnest(range(1, 13)) AS month FROM skill_catalog)
LEFT JOIN mentions USING (skill_id, month)
LEFT JOIN (SELECT month(date_posted) AS month, count(*) AS month_postings FROM originals GROUP BY ALL) USING (month)
GROUP BY skill_id, month
