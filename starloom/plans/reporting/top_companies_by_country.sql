SELECT job_country,
       (row_number() OVER (PARTITION BY job_country ORDER BY count(DISTINCT advert) DESC, company_id))::INT
           AS company_rank,
       company_id AS company_key,
       coalesce(name, 'Unknown') AS company_name,
       count(DISTINCT advert) AS original_postings,
       count(*) AS postings
FROM cleaned JOIN companies USING (company_id)
GROUP BY job_country, company_id, name
QUALIFY company_rank <= 5
