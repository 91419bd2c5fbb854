-- Sales, units, revenue and margin per sale date, channel and category of the normalized tables.
WITH items AS (
  SELECT item_id, sale_id, product_id, quantity, item_total FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY landed_at DESC, src_file DESC, src_row DESC) AS rn FROM conformed
  ) WHERE rn = 1
), headers AS (
  SELECT sale_id, sale_date, customer_id, channel, channel_campaigns, min((landed_at, src_file, src_row)) AS first_seen
  FROM conformed WHERE sale_id IS NOT NULL GROUP BY ALL
), sales AS (
  SELECT sale_id, sale_date, lower(trim(channel)) AS channel FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY first_seen DESC) AS rn FROM headers
  ) WHERE rn = 1
), variants AS (
  SELECT product_id, product_name, category, brand, color, size, catalog_price, cost_price, min((landed_at, src_file, src_row)) AS first_seen
  FROM conformed WHERE product_id IS NOT NULL GROUP BY ALL
), products AS (
  SELECT product_id, lower(trim(category)) AS category, cost_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY first_seen DESC) AS rn FROM variants
  ) WHERE rn = 1
)
SELECT s.sale_date, s.channel, p.category, count(DISTINCT s.sale_id) AS sales,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       coalesce(sum(i.item_total), 0) AS revenue,
       coalesce(sum(i.item_total - i.quantity * p.cost_price), 0) AS margin
FROM items i LEFT JOIN sales s ON i.sale_id = s.sale_id LEFT JOIN products p ON i.product_id = p.product_id
GROUP BY s.sale_date, s.channel, p.category
