-- Sales pointing to no stored customer (null included).
SELECT count(*) AS orphaned_sales FROM fact_sale s
WHERE s.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = s.customer_id)
