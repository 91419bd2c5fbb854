-- Position, conformed type and filled count of each export column.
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
filled AS (UNPIVOT (SELECT count(item_id) AS item_id, count(sale_id) AS sale_id, count(sale_date) AS sale_date, count(customer_id) AS customer_id, count(first_name) AS first_name, count(last_name) AS last_name, count(email) AS email, count(gender) AS gender, count(age_range) AS age_range, count(country) AS country, count(signup_date) AS signup_date, count(product_id) AS product_id, count(product_name) AS product_name, count(category) AS category, count(brand) AS brand, count(color) AS color, count(size) AS size, count(catalog_price) AS catalog_price, count(cost_price) AS cost_price, count(channel) AS channel, count(channel_campaigns) AS channel_campaigns, count(quantity) AS quantity, count(unit_price) AS unit_price, count(original_price) AS original_price, count(discount_applied) AS discount_applied, count(discount_percent) AS discount_percent, count(discounted) AS discounted, count(item_total) AS item_total, count(total_amount) AS total_amount FROM conformed) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT CAST(l.position AS INTEGER) AS position, l.column_name, l.data_type, f.non_null
FROM layout l JOIN filled f USING (column_name)
