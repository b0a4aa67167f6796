SELECT weekofyear(date_posted)::INT AS week, count(*) AS postings FROM cleaned GROUP BY ALL ORDER BY week
