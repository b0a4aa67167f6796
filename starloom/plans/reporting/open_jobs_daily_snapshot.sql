WITH days AS (SELECT date_posted AS day FROM load_days),
in_force AS (
    SELECT day, job_id, arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id
    FROM days JOIN posting_feed ON received_at::DATE <= day
    GROUP BY ALL
),
open_on AS (
    SELECT day, job_id, job_country, job_title_short
    FROM days JOIN filled ON date_posted <= day ANTI JOIN in_force USING (day, job_id)
    UNION
    SELECT day, job_id, job_country, job_title_short
    FROM in_force JOIN delivered USING (job_id, delivery_id) WHERE date_posted <= day
),
compared AS (
    SELECT day, job_id, job_country, job_title_short, bool_or(is_today) AS today, bool_or(NOT is_today) AS yesterday
    FROM (SELECT *, true AS is_today FROM open_on UNION ALL SELECT * REPLACE (day + 1 AS day), false FROM open_on)
    GROUP BY ALL
)
SELECT day AS snapshot_date, job_country, job_title_short,
       count(*) FILTER (today) AS open_jobs,
       count(*) FILTER (NOT yesterday) AS opened,
       count(*) FILTER (NOT today) AS closed
FROM compared SEMI JOIN days USING (day)
GROUP BY ALL
