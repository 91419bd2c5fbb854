-- Products table after loading 2025-06-16.
WITH day AS (SELECT * FROM checked WHERE sale_date = DATE '2025-06-16'),
slice AS (SELECT * FROM day WHERE NOT EXISTS (SELECT 1 FROM day WHERE rejected)),
variants AS (
  SELECT product_id, product_name, category, brand, color, size, catalog_price, cost_price,
         min((landed_at, src_file, src_row)) AS first_seen
  FROM slice GROUP BY ALL
),
batch AS (
  SELECT product_id, product_name, category, brand, color, size, catalog_price, cost_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY first_seen DESC) AS rn FROM variants) WHERE rn = 1
)
SELECT * FROM dim_product f WHERE f.product_id IS NULL OR f.product_id NOT IN (SELECT product_id FROM batch)
UNION ALL SELECT * FROM batch
