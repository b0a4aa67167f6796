WITH states AS (
    SELECT company_id AS company_key,
           coalesce(COLUMNS('^(name|link|link_google|thumbnail)$'), 'Unknown') AS 'company_\1',
           change_id IS NOT NULL AS is_change
    FROM (FROM companies UNION ALL BY NAME FROM latest_company_changes)
)
SELECT * EXCLUDE (is_change), CASE
    WHEN bool_and(is_change) OVER company THEN 'inserted'
    WHEN count(DISTINCT (company_name, company_link, company_link_google, company_thumbnail)) OVER company > 1
        THEN 'updated'
    ELSE 'unchanged' END AS action
FROM states
WINDOW company AS (PARTITION BY company_key)
QUALIFY is_change = bool_or(is_change) OVER company
