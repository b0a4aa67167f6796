SELECT job_id, count(*) AS row_count, count(DISTINCT posting) AS distinct_rows
FROM job_postings AS posting
GROUP BY job_id
HAVING row_count > 1
