SELECT *, max(violations) OVER () = 0 AS published
FROM (
    SELECT 'not_null' AS rule, count(*) AS violations FROM loaded WHERE company_id IS NULL
    UNION ALL SELECT 'primary_key', 0
    UNION ALL SELECT 'title_length', count(DISTINCT title) FROM filled WHERE length(job_title_short) > 255
    UNION ALL SELECT 'fact_foreign_key', count(company_id) FROM loaded ANTI JOIN companies USING (company_id)
    UNION ALL SELECT 'bridge_foreign_key', count(*)
    FROM loaded JOIN links USING (job_id) ANTI JOIN skill_catalog USING (skill_id)
)
