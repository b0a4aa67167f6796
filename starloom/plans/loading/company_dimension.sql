SELECT company_id AS company_key,
       coalesce(COLUMNS('^(name|link|link_google|thumbnail)$'), 'Unknown') AS 'company_\1'
FROM companies
