SELECT received_at::DATE AS received_date,
       count(*) AS deliveries,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (NOT withdrawn AND companies.company_id IS NULL) AS orphan_company,
       count(*) FILTER (NOT withdrawn AND job_posted_date IS NULL) AS missing_date,
       count(*) FILTER (NOT withdrawn AND salary_year_avg IS NULL AND salary_hour_avg IS NULL) AS missing_salary,
       count(*) FILTER (NOT withdrawn AND received_at > job_posted_date + INTERVAL 168 HOUR) AS late_postings
FROM (SELECT DISTINCT * FROM posting_feed) AS feed
LEFT JOIN companies ON companies.company_id = feed.company_id
GROUP BY ALL
