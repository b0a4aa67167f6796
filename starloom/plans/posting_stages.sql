-- The stages of the postings, before and after the change feed, for the statements beside the jobs.
WITH latest_deliveries AS (
    SELECT * FROM posting_feed
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
filled_postings_and_deliveries AS (
    SELECT *,
           job_posted_date::DATE AS date_posted,
           job_posted_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-12-31' AS in_window,
           struct_pack(company_id, job_title, job_title_short, job_country, job_location, search_location, job_via,
                       salary_rate, job_schedule_type, job_work_from_home, job_health_insurance,
                       job_no_degree_mention, salary_year_avg, salary_hour_avg) AS advert,
           struct_pack(job_title, job_title_short) AS title,
           struct_pack(job_country, job_location, search_location) AS place,
           struct_pack(salary_rate, job_work_from_home, job_health_insurance, job_no_degree_mention,
                       job_schedule_type) AS profile
    FROM (
        SELECT delivery_id, job_id, company_id, job_posted_date, salary_year_avg, salary_hour_avg,
               coalesce(COLUMNS('^job_(title|title_short|country|location|via|schedule_type)$'), 'Unknown'),
               coalesce(COLUMNS('^(search_location|salary_rate)$'), 'Unknown'),
               coalesce(COLUMNS('^job_(work_from_home|health_insurance|no_degree_mention)$'), false)
        FROM (SELECT * FROM job_postings UNION ALL BY NAME SELECT DISTINCT * FROM posting_feed WHERE NOT withdrawn)
    )
),
filled AS (SELECT * FROM filled_postings_and_deliveries WHERE delivery_id IS NULL),
delivered AS (SELECT * FROM filled_postings_and_deliveries WHERE delivery_id IS NOT NULL),
loaded AS (
    SELECT *,
           strftime(date_posted, '%Y%m%d')::INT AS date_key,
           row_number() OVER (ORDER BY date_posted, company_id, job_id, title, place, profile, job_via,
                                       salary_year_avg, salary_hour_avg) AS job_key,
           max(job_id) OVER (PARTITION BY advert, date_posted) AS kept_job_id,
           date_posted = min(date_posted) OVER (PARTITION BY advert) AS original_posting
    FROM (SELECT DISTINCT * EXCLUDE (job_posted_date) FROM filled WHERE in_window)
),
cleaned AS (SELECT * FROM loaded WHERE job_id = kept_job_id),
originals AS (SELECT * FROM cleaned WHERE original_posting),
accepted AS (
    SELECT * FROM loaded WHERE company_id IN (SELECT company_id FROM companies) AND length(job_title_short) <= 255
),
merged AS (
    SELECT * FROM loaded WHERE job_id NOT IN (SELECT job_id FROM posting_feed)
    UNION ALL BY NAME
    SELECT *, (SELECT count(*) FROM loaded) + row_number() OVER (ORDER BY date_posted, company_id, job_id) AS job_key
    FROM delivered
    WHERE in_window AND delivery_id IN (SELECT delivery_id FROM latest_deliveries)
),
links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
catalogued_links AS (SELECT * FROM links WHERE skill_id IN (SELECT skill_id FROM skill_catalog)),
load_days AS (
    SELECT day::DATE AS date_posted FROM generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS t(day)
),
calendar AS (SELECT * FROM load_days UNION ALL SELECT DATE '1900-01-01'),
daily AS (
    SELECT date_posted,
           greatest(count(job_id), 1) AS postings,
           lag(postings) OVER (ORDER BY date_posted) AS prv_day,
           postings - prv_day AS diff_vs_prv_day,
           count(job_id) AS true_postings
    FROM calendar LEFT JOIN cleaned USING (date_posted)
    GROUP BY date_posted
),
outlier_days AS (
    SELECT * FROM daily WHERE date_posted BETWEEN '2023-01-02' AND '2023-12-30' AND 2 * abs(diff_vs_prv_day) > postings
),
latest_company_changes AS (
    SELECT * FROM company_changes
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY changed_at DESC, change_id DESC) = 1
)
