WITH days AS (
    SELECT date_posted, true_postings, median(true_postings) OVER () AS usual
    FROM daily
    WHERE date_posted BETWEEN '2023-01-01' AND '2023-12-30'
)
SELECT min(date_posted) AS first_date, max(date_posted) AS last_date, count(*)::INT AS days,
       sum(true_postings)::BIGINT AS postings, count(*) * max(usual) - postings AS shortfall
FROM (SELECT *, count(*) FILTER (2 * true_postings >= usual) OVER (ORDER BY date_posted) AS normal_days FROM days)
WHERE 2 * true_postings < usual
GROUP BY normal_days
