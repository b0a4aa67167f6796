SELECT strftime(date_posted, '%Y/%m') AS year_month,
       count(DISTINCT job_key) AS fact_rows,
       count(skill_id) AS bridge_rows,
       count(DISTINCT company_id) AS companies,
       min(date_key) AS min_date_key,
       max(date_key) AS max_date_key
FROM loaded LEFT JOIN links USING (job_id)
GROUP BY ALL
