SELECT date_posted, count(job_id) AS postings, lag(postings) OVER (ORDER BY date_posted) AS prv_day,
       CASE WHEN 2 * postings > 3 * prv_day THEN 'rise' WHEN 2 * postings < prv_day THEN 'drop' ELSE 'none' END AS alert
FROM load_days LEFT JOIN filled USING (date_posted)
GROUP BY date_posted
