-- Without job_key, whose order is arbitrary.
SELECT job_id, coalesce(name, 'Unknown') AS company_name, title.*, job_country, job_location
FROM (SELECT *, count(*) OVER (PARTITION BY company_id) AS n FROM loaded JOIN companies USING (company_id))
QUALIFY rank() OVER (ORDER BY n DESC, company_id) = 1
