SELECT repost.job_id,
       repost.date_posted,
       count(*)::INT AS repost_number,
       arg_min(earlier.job_id, earlier.date_posted) AS original_job_id,
       arg_max(earlier.job_id, earlier.date_posted) AS previous_job_id,
       max(repost.date_posted - earlier.date_posted)::INT AS days_since_original,
       min(repost.date_posted - earlier.date_posted)::INT AS days_since_previous
FROM cleaned AS repost
JOIN cleaned AS earlier
    ON earlier.advert IS NOT DISTINCT FROM repost.advert AND earlier.date_posted < repost.date_posted
GROUP BY repost.job_key, repost.job_id, repost.date_posted
