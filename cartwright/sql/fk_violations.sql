-- Child rows whose non-null foreign key has no parent.
SELECT 'sales' AS table_name, 'customer_id' AS fk_column, s.sale_id AS child_key, s.customer_id AS missing_value
FROM fact_sale s WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT 'sale_items', 'sale_id', i.item_id, i.sale_id
FROM fact_sale_item i WHERE i.sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_sale s WHERE s.sale_id = i.sale_id)
UNION ALL
SELECT 'sale_items', 'product_id', i.item_id, i.product_id
FROM fact_sale_item i WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = i.product_id)
