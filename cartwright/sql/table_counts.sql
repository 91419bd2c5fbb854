-- Row count of each stored table.
SELECT 'customers' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'products', count(*) FROM dim_product
UNION ALL SELECT 'sales', count(*) FROM fact_sale
UNION ALL SELECT 'sale_items', count(*) FROM fact_sale_item
