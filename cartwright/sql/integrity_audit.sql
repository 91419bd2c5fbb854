-- One audit row per stored table: rows, repeated keys, missing required values, orphans.
WITH counts AS (
  SELECT 'customers' AS table_name, count(*) AS rows,
         (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_required, 0 AS orphans
  FROM dim_customer
  UNION ALL
  SELECT 'products', count(*),
         (SELECT count(*) FROM (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         count(*) FILTER (WHERE product_id IS NULL), 0
  FROM dim_product
  UNION ALL
  SELECT 'sales', count(*),
         (SELECT count(*) FROM (SELECT sale_id FROM fact_sale WHERE sale_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         count(*) FILTER (WHERE sale_id IS NULL) + count(*) FILTER (WHERE sale_date IS NULL) + count(*) FILTER (WHERE customer_id IS NULL),
         count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL))
  FROM fact_sale
  UNION ALL
  SELECT 'sale_items', count(*),
         (SELECT count(*) FROM (SELECT item_id FROM fact_sale_item WHERE item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         count(*) FILTER (WHERE item_id IS NULL) + count(*) FILTER (WHERE sale_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL)
           + count(*) FILTER (WHERE quantity IS NULL) + count(*) FILTER (WHERE unit_price IS NULL) + count(*) FILTER (WHERE item_total IS NULL),
         count(*) FILTER (WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM fact_sale WHERE sale_id IS NOT NULL))
           + count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL))
           + count(*) FILTER (WHERE sale_id IS NULL OR product_id IS NULL)
  FROM fact_sale_item
)
SELECT table_name, rows, duplicate_keys, null_required, orphans,
       duplicate_keys = 0 AND null_required = 0 AND orphans = 0 AS ok
FROM counts
