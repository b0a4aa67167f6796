-- Without company_version_key, whose order is arbitrary.
WITH states AS (
    SELECT company_id, changed_at AS valid_from,
           {company_name: coalesce(name, 'Unknown'), company_link: coalesce(link, 'Unknown'),
            company_link_google: coalesce(link_google, 'Unknown'),
            company_thumbnail: coalesce(thumbnail, 'Unknown')} AS state
    FROM (FROM companies UNION ALL BY NAME FROM company_changes)
    QUALIFY row_number() OVER (PARTITION BY company_id, changed_at ORDER BY change_id DESC) = 1
),
opening AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY company_id ORDER BY valid_from NULLS FIRST)
)
SELECT company_id, (row_number() OVER history)::INT AS version, state.*, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM opening
WINDOW history AS (PARTITION BY company_id ORDER BY valid_from NULLS FIRST)
