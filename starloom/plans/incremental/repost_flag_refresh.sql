SELECT job_id, company_id, date_posted,
       CASE WHEN job_id < kept_job_id THEN 'copy' WHEN original_posting THEN 'original' ELSE 'repost' END
           AS status_before,
       CASE WHEN job_id < max(job_id) OVER (PARTITION BY advert, date_posted) THEN 'copy'
            WHEN date_posted = min(date_posted) OVER (PARTITION BY advert) THEN 'original'
            ELSE 'repost' END AS status_after
FROM merged
QUALIFY delivery_id IS NULL AND status_before <> status_after
