-- Products with several names or categories.
SELECT product_id, count(DISTINCT product_name) AS names, count(DISTINCT category) AS categories,
       count(DISTINCT brand) AS brands, count(DISTINCT color) AS colors, count(DISTINCT size) AS sizes
FROM conformed WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1
