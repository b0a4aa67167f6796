WITH days AS (SELECT company_id, job_country, advert, date_posted, count(*) AS postings FROM merged GROUP BY ALL),
adverts AS (
    SELECT company_id, job_country, sum(postings) AS all_postings, count(*) AS days,
           count(*) FILTER (postings > 1) AS crowded_days,
           IF(sum(postings) > 1, max(date_posted) - min(date_posted), NULL) AS span
    FROM days GROUP BY company_id, job_country, advert
)
SELECT company_id AS company_key, job_country, coalesce(name, 'Unknown') AS company_name,
       sum(all_postings)::BIGINT AS job_count,
       (sum(sum(all_postings)) OVER (PARTITION BY company_id))::BIGINT AS company_job_count,
       sum(crowded_days)::BIGINT AS same_day_groups,
       sum(all_postings - days)::BIGINT AS rows_to_delete,
       sum(days - 1)::BIGINT AS rows_to_flag,
       count(span) AS repeated_contents, max(span)::INT AS max_span, avg(span) AS avg_span
FROM adverts LEFT JOIN companies USING (company_id)
GROUP BY company_id, job_country, name
