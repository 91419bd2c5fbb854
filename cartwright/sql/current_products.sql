-- Latest variant of each product by first occurrence in file order.
WITH variants AS (
  SELECT product_id, product_name, category, brand, color, size, catalog_price, cost_price,
         min((landed_at, src_file, src_row)) AS first_seen
  FROM conformed WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, product_name, category, brand, color, size, catalog_price, cost_price
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY first_seen DESC) AS rn FROM variants)
WHERE rn = 1
