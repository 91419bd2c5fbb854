-- Report of every requested load: outcome, slice size and variant rows per table.
WITH runs AS (
  SELECT run_id, on_empty,
         CASE WHEN regexp_full_match(run_date, '[0-9]{8}') THEN CAST(try_strptime(run_date, '%Y%m%d') AS DATE) END AS run_day
  FROM load_runs
),
total AS (SELECT count(*) AS rows_read FROM flat_lines),
days AS (
  SELECT sale_date, count(*) AS slice_rows, count(*) FILTER (WHERE rejected) AS rejected_rows
  FROM checked WHERE sale_date IS NOT NULL GROUP BY sale_date
),
cust AS (SELECT sale_date, count(*) AS n FROM (SELECT DISTINCT sale_date, customer_id, first_name, last_name, email, gender, age_range, country, signup_date FROM conformed WHERE sale_date IS NOT NULL) GROUP BY sale_date),
prod AS (SELECT sale_date, count(*) AS n FROM (SELECT DISTINCT sale_date, product_id, product_name, category, brand, color, size, catalog_price, cost_price FROM conformed WHERE sale_date IS NOT NULL) GROUP BY sale_date),
sale AS (SELECT sale_date, count(*) AS n FROM (SELECT DISTINCT sale_date, sale_id, customer_id, channel, channel_campaigns FROM conformed WHERE sale_date IS NOT NULL) GROUP BY sale_date),
j AS (
  SELECT r.run_id, r.run_day, r.on_empty, coalesce(d.slice_rows, 0) AS slice_rows, coalesce(d.rejected_rows, 0) AS rejected_rows,
         c.n AS customers, p.n AS products, s.n AS sales,
         CASE WHEN r.run_day IS NULL THEN 'invalid_date'
              WHEN coalesce(d.slice_rows, 0) = 0 AND r.on_empty = 'error' THEN 'failed'
              WHEN coalesce(d.slice_rows, 0) = 0 THEN 'no_data'
              WHEN d.rejected_rows > 0 THEN 'rejected'
              ELSE 'success' END AS status
  FROM runs r
  LEFT JOIN days d ON d.sale_date = r.run_day
  LEFT JOIN cust c ON c.sale_date = r.run_day
  LEFT JOIN prod p ON p.sale_date = r.run_day
  LEFT JOIN sale s ON s.sale_date = r.run_day
)
SELECT run_id, run_day AS run_date, status,
       CASE WHEN run_day IS NOT NULL THEN (SELECT rows_read FROM total) END AS rows_read,
       CASE WHEN run_day IS NOT NULL THEN slice_rows END AS slice_rows,
       CASE WHEN status = 'success' THEN customers END AS customers,
       CASE WHEN status = 'success' THEN products END AS products,
       CASE WHEN status = 'success' THEN sales END AS sales,
       CASE WHEN status = 'success' THEN slice_rows END AS items
FROM j
