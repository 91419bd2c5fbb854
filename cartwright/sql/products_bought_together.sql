-- Pairs of products in one basket, with each product's baskets, confidence and lift.
WITH items AS (
  SELECT sale_id, product_id FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY landed_at DESC, src_file DESC, src_row DESC) AS rn FROM conformed
  ) WHERE rn = 1
), baskets AS (
  SELECT DISTINCT sale_id, product_id FROM items WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
), per_product AS (
  SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM baskets a JOIN baskets b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id
)
SELECT product_a, product_b, baskets, x.n AS baskets_a, y.n AS baskets_b,
       baskets / x.n AS confidence_ab, baskets / y.n AS confidence_ba,
       baskets * (SELECT count(DISTINCT sale_id) FROM baskets) / (x.n * y.n) AS lift
FROM pairs JOIN per_product x ON x.product_id = product_a JOIN per_product y ON y.product_id = product_b
