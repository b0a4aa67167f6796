SELECT job_id, posting.company_id, job_posted_date, earlier.change_id,
       coalesce(if(earlier.change_id IS NULL, companies.name, earlier.name), 'Unknown') AS name_at_posting,
       coalesce(if(latest.change_id IS NULL, companies.name, latest.name), 'Unknown') AS current_name
FROM (SELECT *, row_number() OVER () AS id FROM job_postings) AS posting
LEFT JOIN companies ON companies.company_id = posting.company_id
LEFT JOIN latest_company_changes AS latest ON latest.company_id = posting.company_id
LEFT JOIN company_changes AS earlier
    ON earlier.company_id = posting.company_id AND earlier.changed_at <= job_posted_date
QUALIFY row_number() OVER (PARTITION BY id ORDER BY earlier.changed_at DESC, earlier.change_id DESC) = 1
