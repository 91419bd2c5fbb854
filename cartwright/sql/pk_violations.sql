-- Key values stored more than once.
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM dim_product WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'sales', sale_id, count(*) FROM fact_sale WHERE sale_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'sale_items', item_id, count(*) FROM fact_sale_item WHERE item_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
