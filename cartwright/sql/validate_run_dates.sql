-- Requested load dates validated and converted.
WITH v AS (
  SELECT run_id, run_date,
         CASE WHEN regexp_full_match(run_date, '[0-9]{8}') THEN CAST(try_strptime(run_date, '%Y%m%d') AS DATE) END AS run_day
  FROM load_runs
)
SELECT run_id, run_date, run_day IS NOT NULL AS valid, run_day,
       strftime(run_day, '%Y-%m-%d') AS iso_date, replace(strftime(run_day, '%Y-%m-%d'), '-', '') AS date_key
FROM v
