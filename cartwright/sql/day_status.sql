-- Each valid requested date with its slice size.
WITH days AS (
  SELECT DISTINCT CAST(try_strptime(run_date, '%Y%m%d') AS DATE) AS run_date FROM load_runs
  WHERE regexp_full_match(run_date, '[0-9]{8}') AND try_strptime(run_date, '%Y%m%d') IS NOT NULL
),
counts AS (SELECT sale_date, count(*) AS n FROM conformed WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT d.run_date, coalesce(c.n, 0) AS slice_rows, CASE WHEN coalesce(c.n, 0) > 0 THEN 'success' ELSE 'no_data' END AS status
FROM days d LEFT JOIN counts c ON c.sale_date = d.run_date
