-- Rows beside distinct items, sales, products and customers.
SELECT count(*) AS rows, count(DISTINCT item_id) AS items, count(DISTINCT sale_id) AS sales,
       count(DISTINCT product_id) AS products, count(DISTINCT customer_id) AS customers,
       CASE WHEN count(DISTINCT sale_id) = 0 THEN NULL ELSE count(*) / count(DISTINCT sale_id) END AS lines_per_sale
FROM conformed
