SELECT row_number() OVER (ORDER BY title) AS job_title_key, title.* FROM (SELECT DISTINCT title FROM filled)
