-- Stored rows with a null key or required column.
SELECT 'customers' AS table_name, customer_id AS key_value, 'customer_id' AS column_name FROM dim_customer WHERE customer_id IS NULL
UNION ALL SELECT 'products', product_id, 'product_id' FROM dim_product WHERE product_id IS NULL
UNION ALL SELECT 'sales', sale_id, 'sale_id' FROM fact_sale WHERE sale_id IS NULL
UNION ALL SELECT 'sales', sale_id, 'sale_date' FROM fact_sale WHERE sale_date IS NULL
UNION ALL SELECT 'sales', sale_id, 'customer_id' FROM fact_sale WHERE customer_id IS NULL
UNION ALL SELECT 'sale_items', item_id, 'item_id' FROM fact_sale_item WHERE item_id IS NULL
UNION ALL SELECT 'sale_items', item_id, 'sale_id' FROM fact_sale_item WHERE sale_id IS NULL
UNION ALL SELECT 'sale_items', item_id, 'product_id' FROM fact_sale_item WHERE product_id IS NULL
UNION ALL SELECT 'sale_items', item_id, 'quantity' FROM fact_sale_item WHERE quantity IS NULL
UNION ALL SELECT 'sale_items', item_id, 'unit_price' FROM fact_sale_item WHERE unit_price IS NULL
UNION ALL SELECT 'sale_items', item_id, 'item_total' FROM fact_sale_item WHERE item_total IS NULL
