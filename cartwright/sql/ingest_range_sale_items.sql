-- Sale items after daily loads of the span in date order; rejected dates skipped.
WITH flagged AS (SELECT * FROM checked WHERE sale_date BETWEEN DATE '2025-05-01' AND DATE '2025-07-31'),
ok_dates AS (SELECT sale_date FROM flagged GROUP BY sale_date HAVING bool_or(rejected) = false),
good AS (SELECT * FROM flagged WHERE sale_date IN (SELECT sale_date FROM ok_dates)),
batch AS (
  SELECT item_id, sale_id, product_id, quantity, unit_price, original_price, discount_applied, discount_percent, item_total
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sale_date DESC, landed_at DESC, src_file DESC, src_row DESC) AS rn FROM good)
  WHERE rn = 1
)
SELECT * FROM fact_sale_item f WHERE f.item_id IS NULL OR f.item_id NOT IN (SELECT item_id FROM batch)
UNION ALL SELECT * FROM batch
