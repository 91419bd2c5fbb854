-- Report of loading 2025-06-16: status, lines read, slice size and variant rows per table.
WITH day AS (SELECT * FROM checked WHERE sale_date = DATE '2025-06-16'),
s AS (
  SELECT count(*) AS slice_rows, count(*) FILTER (WHERE rejected) AS rejected_rows,
         (SELECT count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name, email, gender, age_range, country, signup_date FROM day)) AS customers,
         (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category, brand, color, size, catalog_price, cost_price FROM day)) AS products,
         (SELECT count(*) FROM (SELECT DISTINCT sale_id, sale_date, customer_id, channel, channel_campaigns FROM day)) AS sales
  FROM day
),
r AS (
  SELECT *, CASE WHEN slice_rows = 0 THEN 'no_data' WHEN rejected_rows > 0 THEN 'rejected' ELSE 'success' END AS status FROM s
)
SELECT DATE '2025-06-16' AS run_date, status, (SELECT count(*) FROM flat_lines) AS rows_read, slice_rows,
       CASE WHEN status = 'success' THEN customers END AS customers,
       CASE WHEN status = 'success' THEN products END AS products,
       CASE WHEN status = 'success' THEN sales END AS sales,
       CASE WHEN status = 'success' THEN slice_rows END AS items
FROM r
