SELECT (SELECT count(*) FROM loaded) AS rows_before,
       count(*) AS duplicate_groups,
       sum(n)::BIGINT AS rows_in_groups,
       coalesce(sum(n - 1), 0)::BIGINT AS rows_to_delete,
       (SELECT count(*) FROM loaded) - rows_to_delete AS expected_rows,
       (SELECT count(*) FROM cleaned) AS actual_rows,
       (SELECT count(*) FROM cleaned WHERE NOT original_posting) AS reposts_flagged
FROM (SELECT count(*) AS n FROM loaded GROUP BY advert, date_posted)
WHERE n > 1
