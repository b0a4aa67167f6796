WITH whole_year AS (
    SELECT DISTINCT job_id, advert, coalesce(date_posted, DATE '1900-01-01') AS day
    FROM filled
    WHERE date_posted IS NULL OR year(date_posted) = 2023
)
SELECT strftime(date_posted, '%Y%m%d')::INT AS date_key,
       (SELECT count(*) FROM whole_year WHERE day = calendar.date_posted) AS fact_rows,
       (SELECT count(*) FROM loaded WHERE loaded.date_posted = calendar.date_posted) AS standard_rows
FROM calendar
