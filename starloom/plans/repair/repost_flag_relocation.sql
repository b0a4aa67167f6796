SELECT row_number() OVER (ORDER BY profile, original_posting) AS job_profile_key, profile.*, original_posting, postings
FROM (SELECT profile, original_posting, count(*) AS postings FROM cleaned GROUP BY ALL)
