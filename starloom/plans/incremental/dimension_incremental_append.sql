SELECT row_number() OVER (ORDER BY is_new, title) AS job_title_key, if(is_new, NULL, job_title_key) AS previous_key,
       title.*, is_new
FROM (SELECT title, bool_and(delivery_id IS NOT NULL) AS is_new FROM filled_postings_and_deliveries GROUP BY ALL)
