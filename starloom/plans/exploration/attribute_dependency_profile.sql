WITH attributes(family, name) AS (
    VALUES (1, 'job_country'), (1, 'search_location'), (1, 'job_location'), (2, 'job_title'), (2, 'job_title_short')
),
cells AS (
    UNPIVOT (SELECT row_number() OVER () AS id, COLUMNS('title|country|location') FROM job_postings)
    ON COLUMNS(* EXCLUDE (id))
),
per_value AS (
    SELECT determinant, dependent, sum(n) AS n, max(n) AS agreeing, count(*) AS variants
    FROM (SELECT a.name AS determinant, b.name AS dependent, a.value, b.value AS other, count(*) AS n
          FROM cells AS a JOIN cells AS b USING (id) GROUP BY ALL)
    GROUP BY determinant, dependent, value
)
SELECT a.name AS determinant,
       b.name AS dependent,
       coalesce(sum(n), 0)::BIGINT AS compared_rows,
       count(n) AS determinant_values,
       count(*) FILTER (variants > 1) AS ambiguous_values,
       coalesce(sum(n - agreeing), 0)::BIGINT AS violating_rows
FROM attributes AS a
JOIN attributes AS b ON a.family = b.family AND a.name <> b.name
LEFT JOIN per_value ON per_value.determinant = a.name AND per_value.dependent = b.name
GROUP BY a.name, b.name
