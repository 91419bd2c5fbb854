-- Items on several raw rows: rows, distinct versions, files and arrival span.
SELECT item_id, count(*) AS rows,
       count(DISTINCT (sale_id, sale_date, customer_id, first_name, last_name, email, gender, age_range, country, signup_date,
                       product_id, product_name, category, brand, color, size, catalog_price, cost_price, channel,
                       channel_campaigns, quantity, unit_price, original_price, discount_applied, discount_percent,
                       discounted, item_total, total_amount)) AS versions,
       count(DISTINCT src_file) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM flat_lines GROUP BY item_id HAVING count(*) > 1
