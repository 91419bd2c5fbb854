-- Distinct non-null values per export column and their share of all rows.
WITH column_values AS (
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
n AS (SELECT count(*) AS rows FROM conformed)
SELECT column_name, distinct_values, 100.0 * distinct_values / rows AS distinct_pct FROM per_column, n
