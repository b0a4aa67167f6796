WITH countries AS (
    SELECT job_country,
           min(salary_year_avg) AS lowest,
           max(salary_year_avg) AS highest,
           quantile_cont(salary_year_avg::DOUBLE, [0.05, 0.5, 0.95]) AS p,
           min(salary_hour_avg) AS min_hour_salary,
           max(salary_hour_avg) AS max_hour_salary,
           count(*) AS job_postings
    FROM cleaned
    GROUP BY ALL
)
SELECT job_country,
       round(lowest)::BIGINT AS min_year_salary,
       round(highest)::BIGINT AS max_year_salary,
       round_even(round(p[2], 6), 0)::BIGINT AS median_year_salary,
       min_hour_salary,
       max_hour_salary,
       job_postings,
       round(highest - lowest)::BIGINT AS range_year_salary,
       round_even(round(p[3] - p[1], 6), 0)::BIGINT AS range_year_salary_05_95_pct
FROM countries
WHERE lowest IS NOT NULL
ORDER BY range_year_salary_05_95_pct DESC
