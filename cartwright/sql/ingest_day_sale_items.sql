-- Sale-items table after loading 2025-06-16: each item's last line of the day wins.
WITH day AS (SELECT * FROM checked WHERE sale_date = DATE '2025-06-16'),
slice AS (SELECT * FROM day WHERE NOT EXISTS (SELECT 1 FROM day WHERE rejected)),
batch AS (
  SELECT item_id, sale_id, product_id, quantity, unit_price, original_price, discount_applied, discount_percent, item_total
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY landed_at DESC, src_file DESC, src_row DESC) AS rn FROM slice)
  WHERE rn = 1
)
SELECT * FROM fact_sale_item f WHERE f.item_id IS NULL OR f.item_id NOT IN (SELECT item_id FROM batch)
UNION ALL SELECT * FROM batch
