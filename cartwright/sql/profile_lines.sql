-- Every export column profiled: type, filled and distinct counts, missing share, constancy, band.
WITH layout(position, column_name, data_type) AS (VALUES
  (1, 'item_id', 'bigint'),
  (2, 'sale_id', 'bigint'),
  (3, 'sale_date', 'date'),
  (4, 'customer_id', 'bigint'),
  (5, 'first_name', 'string'),
  (6, 'last_name', 'string'),
  (7, 'email', 'string'),
  (8, 'gender', 'string'),
  (9, 'age_range', 'string'),
  (10, 'country', 'string'),
  (11, 'signup_date', 'date'),
  (12, 'product_id', 'bigint'),
  (13, 'product_name', 'string'),
  (14, 'category', 'string'),
  (15, 'brand', 'string'),
  (16, 'color', 'string'),
  (17, 'size', 'string'),
  (18, 'catalog_price', 'decimal(10,2)'),
  (19, 'cost_price', 'decimal(10,2)'),
  (20, 'channel', 'string'),
  (21, 'channel_campaigns', 'string'),
  (22, 'quantity', 'int'),
  (23, 'unit_price', 'decimal(10,2)'),
  (24, 'original_price', 'decimal(10,2)'),
  (25, 'discount_applied', 'decimal(10,2)'),
  (26, 'discount_percent', 'string'),
  (27, 'discounted', 'int'),
  (28, 'item_total', 'decimal(10,2)'),
  (29, 'total_amount', 'decimal(10,2)')
),
column_values AS (
  UNPIVOT (SELECT
    CAST(item_id AS VARCHAR) AS item_id,
    CAST(sale_id AS VARCHAR) AS sale_id,
    CAST(sale_date AS VARCHAR) AS sale_date,
    CAST(customer_id AS VARCHAR) AS customer_id,
    CAST(first_name AS VARCHAR) AS first_name,
    CAST(last_name AS VARCHAR) AS last_name,
    CAST(email AS VARCHAR) AS email,
    CAST(gender AS VARCHAR) AS gender,
    CAST(age_range AS VARCHAR) AS age_range,
    CAST(country AS VARCHAR) AS country,
    CAST(signup_date AS VARCHAR) AS signup_date,
    CAST(product_id AS VARCHAR) AS product_id,
    CAST(product_name AS VARCHAR) AS product_name,
    CAST(category AS VARCHAR) AS category,
    CAST(brand AS VARCHAR) AS brand,
    CAST(color AS VARCHAR) AS color,
    CAST(size AS VARCHAR) AS size,
    CAST(catalog_price AS VARCHAR) AS catalog_price,
    CAST(cost_price AS VARCHAR) AS cost_price,
    CAST(channel AS VARCHAR) AS channel,
    CAST(channel_campaigns AS VARCHAR) AS channel_campaigns,
    CAST(quantity AS VARCHAR) AS quantity,
    CAST(unit_price AS VARCHAR) AS unit_price,
    CAST(original_price AS VARCHAR) AS original_price,
    CAST(discount_applied AS VARCHAR) AS discount_applied,
    CAST(discount_percent AS VARCHAR) AS discount_percent,
    CAST(discounted AS VARCHAR) AS discounted,
    CAST(item_total AS VARCHAR) AS item_total,
    CAST(total_amount AS VARCHAR) AS total_amount
  FROM conformed) ON COLUMNS(*) INTO NAME column_name VALUE value
),
per_column AS (
  SELECT column_name, count(DISTINCT value) AS distinct_values, min(value) AS value FROM column_values GROUP BY column_name
),
n AS (SELECT count(*) AS rows FROM conformed),
filled AS (SELECT column_name, count(*) AS non_null FROM column_values GROUP BY column_name),
p AS (
  SELECT l.position, l.column_name, l.data_type, coalesce(f.non_null, 0) AS non_null,
         coalesce(c.distinct_values, 0) AS distinct_values, n.rows
  FROM layout l LEFT JOIN filled f USING (column_name) LEFT JOIN per_column c USING (column_name), n
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, non_null, distinct_values,
       100.0 * distinct_values / rows AS distinct_pct, rows - non_null AS missing,
       100.0 * (rows - non_null) / rows AS missing_pct, distinct_values = 1 AS is_constant,
       CASE WHEN 100.0 * distinct_values / rows > 90 THEN 'high' WHEN 100.0 * distinct_values / rows < 10 THEN 'low' ELSE 'mid' END AS band
FROM p
