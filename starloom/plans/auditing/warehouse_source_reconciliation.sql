SELECT strftime(date_posted, '%Y/%m') AS year_month,
       count(*) AS source_postings,
       count(*) FILTER (job_key IN (SELECT job_key FROM accepted)) AS in_fact,
       0::BIGINT AS deleted_copies,
       count(*) FILTER (job_key NOT IN (SELECT job_key FROM accepted)) AS quarantined,
       0::BIGINT AS missing,
       0::BIGINT AS unexpected
FROM loaded
GROUP BY year_month
