SELECT strftime(date_posted, '%Y/%m') AS year_month, job_country, job_title_short,
       count(*) FILTER (NOT is_after) AS postings_before,
       count(*) FILTER (is_after) AS postings_after,
       count(salary_year_avg) FILTER (is_after) AS salaried_after,
       sum(salary_year_avg) FILTER (is_after) AS salary_sum_after
FROM (SELECT *, false AS is_after FROM loaded UNION ALL BY NAME SELECT *, true AS is_after FROM merged)
GROUP BY ALL
