-- Null counts per export column, only columns with nulls.
WITH n AS (SELECT count(*) AS rows FROM conformed),
m AS (
  UNPIVOT (SELECT
    count(*) - count(item_id) AS item_id, count(*) - count(sale_id) AS sale_id, count(*) - count(sale_date) AS sale_date,
    count(*) - count(customer_id) AS customer_id, count(*) - count(first_name) AS first_name, count(*) - count(last_name) AS last_name,
    count(*) - count(email) AS email, count(*) - count(gender) AS gender, count(*) - count(age_range) AS age_range,
    count(*) - count(country) AS country, count(*) - count(signup_date) AS signup_date, count(*) - count(product_id) AS product_id,
    count(*) - count(product_name) AS product_name, count(*) - count(category) AS category, count(*) - count(brand) AS brand,
    count(*) - count(color) AS color, count(*) - count(size) AS size, count(*) - count(catalog_price) AS catalog_price,
    count(*) - count(cost_price) AS cost_price, count(*) - count(channel) AS channel, count(*) - count(channel_campaigns) AS channel_campaigns,
    count(*) - count(quantity) AS quantity, count(*) - count(unit_price) AS unit_price, count(*) - count(original_price) AS original_price,
    count(*) - count(discount_applied) AS discount_applied, count(*) - count(discount_percent) AS discount_percent,
    count(*) - count(discounted) AS discounted, count(*) - count(item_total) AS item_total, count(*) - count(total_amount) AS total_amount
  FROM conformed) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, missing, 100.0 * missing / rows AS missing_pct FROM m, n WHERE missing > 0
