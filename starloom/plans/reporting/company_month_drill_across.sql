SELECT company_id AS company_key, year_month, coalesce(name, 'Unknown') AS company_name,
       coalesce(COLUMNS('^(postings|deliveries|changes)$'), 0)
FROM (SELECT company_id, strftime(date_posted, '%Y/%m') AS year_month, count(*) AS postings FROM loaded GROUP BY ALL)
FULL JOIN (
    SELECT company_id, strftime(received_at, '%Y/%m') AS year_month, count(DISTINCT delivery_id) AS deliveries
    FROM posting_feed WHERE NOT withdrawn GROUP BY ALL
) USING (company_id, year_month)
FULL JOIN (
    SELECT company_id, strftime(changed_at, '%Y/%m') AS year_month, count(DISTINCT change_id) AS changes
    FROM company_changes GROUP BY ALL
) USING (company_id, year_month)
LEFT JOIN companies USING (company_id)
WHERE company_id IS NOT NULL
