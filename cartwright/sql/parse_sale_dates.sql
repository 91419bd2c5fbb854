-- Each distinct sale-date text read as a calendar day.
WITH d AS (
  SELECT DISTINCT sale_date AS sale_date_text,
         CASE WHEN sale_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE sale_date END AS t
  FROM flat_lines
)
SELECT sale_date_text,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE) END AS sale_day,
       coalesce(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS has_time
FROM d
