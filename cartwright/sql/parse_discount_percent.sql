-- Each distinct percent text read as percent points.
WITH d AS (SELECT DISTINCT discount_percent FROM flat_lines),
p AS (
  SELECT discount_percent,
         CASE WHEN discount_percent IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL
              WHEN regexp_full_match(trim(replace(discount_percent, '%', '')), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(replace(discount_percent, '%', '')) AS DOUBLE) END AS percent
  FROM d
)
SELECT discount_percent, percent, percent IS NOT NULL AS is_valid FROM p
