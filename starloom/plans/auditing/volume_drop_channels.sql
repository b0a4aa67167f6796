WITH losses AS (
    SELECT drops.date_posted, job_via,
           count(*) FILTER (cleaned.date_posted < drops.date_posted) AS earlier,
           count(*) FILTER (cleaned.date_posted = drops.date_posted) AS later
    FROM outlier_days AS drops
    JOIN cleaned ON cleaned.date_posted BETWEEN drops.date_posted - 1 AND drops.date_posted
    WHERE diff_vs_prv_day < 0
    GROUP BY ALL
    HAVING earlier > later
)
SELECT date_posted,
       (row_number() OVER (PARTITION BY date_posted ORDER BY later - earlier, job_via))::INT AS channel_rank,
       job_via,
       earlier AS prv_day,
       later AS postings,
       (earlier - later) / sum(earlier - later) OVER (PARTITION BY date_posted) AS share_of_drop
FROM losses
QUALIFY channel_rank <= 3
