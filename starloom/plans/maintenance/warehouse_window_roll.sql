WITH rolled AS (
    SELECT advert, date_posted, max(job_id) AS job_id,
           date_posted = min(date_posted) OVER (PARTITION BY advert) AS original_posting
    FROM filled
    WHERE job_posted_date BETWEEN TIMESTAMP '2023-02-01' AND TIMESTAMP '2024-01-31'
    GROUP BY advert, date_posted
),
star_and_archive AS (
    SELECT r.job_id, r.advert.company_id AS company_id, r.date_posted,
           IF(c.job_key IS NULL, 'added', 'kept') AS state, r.original_posting
    FROM rolled r
    LEFT JOIN cleaned c
        ON r.job_id = c.job_id AND r.date_posted = c.date_posted AND r.advert IS NOT DISTINCT FROM c.advert
    UNION ALL
    SELECT job_id, company_id, date_posted, 'archived', original_posting FROM cleaned WHERE date_posted < '2023-02-01'
)
SELECT star_and_archive.*, coalesce(skill_count, 0) AS skill_count
FROM star_and_archive LEFT JOIN (SELECT job_id, count(*) AS skill_count FROM links GROUP BY ALL) USING (job_id)
