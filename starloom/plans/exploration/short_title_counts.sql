SELECT job_title_short, count(*) AS row_count FROM job_postings GROUP BY ALL
