WITH members AS (
    SELECT job_key, 'skill' AS lookup, skill_id FROM loaded JOIN links USING (job_id)
    UNION ALL BY NAME SELECT job_key, 'title' AS lookup, title FROM loaded
    UNION ALL BY NAME SELECT job_key, 'location' AS lookup, place FROM loaded
    UNION ALL BY NAME SELECT job_key, 'profile' AS lookup, profile FROM loaded
    UNION ALL BY NAME SELECT job_key, 'channel' AS lookup, job_via FROM loaded
),
numbered AS (
    SELECT job_key, lookup, dense_rank() OVER (ORDER BY skill_id, title, place, profile, job_via) AS member FROM members
),
probes AS (
    SELECT probe, member
    FROM (SELECT lookup, member, count(*) AS postings, unnest(['commonest', 'rarest']) AS probe
          FROM numbered GROUP BY lookup, member)
    QUALIFY row_number() OVER (PARTITION BY lookup, probe ORDER BY IF(probe = 'rarest', postings, -postings), member) = 1
)
SELECT lookup, probe, job_key, job_id, date_posted, advert.*
FROM probes JOIN numbered USING (member) JOIN loaded USING (job_key)
