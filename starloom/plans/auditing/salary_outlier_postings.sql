-- In cents the quartiles and fences are multiples of an eighth, which doubles hold exactly.
SELECT job_id, date_posted, job_country, salary_year_avg, q[1] / 100 AS q1, q[2] / 100 AS q3,
       if(cents < q[1], 'low', 'high') AS side
FROM (
    SELECT *, quantile_cont(cents, [0.25, 0.75]) OVER country AS q, count(cents) OVER country AS n
    FROM (SELECT *, (salary_year_avg::DECIMAL(30, 2) * 100)::DOUBLE AS cents FROM cleaned)
    WINDOW country AS (PARTITION BY job_country)
)
WHERE n >= 8 AND cents NOT BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
