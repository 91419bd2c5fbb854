-- Cells of the flat file against the four normalized tables.
SELECT count(*) * 29 AS flat_cells,
       8 * count(DISTINCT customer_id) + 8 * count(DISTINCT product_id) + 6 * count(DISTINCT sale_id) + 9 * count(DISTINCT item_id) AS normalized_cells,
       100.0 * (1 - (8 * count(DISTINCT customer_id) + 8 * count(DISTINCT product_id) + 6 * count(DISTINCT sale_id) + 9 * count(DISTINCT item_id)) / (count(*) * 29.0)) AS savings_pct
FROM flat_lines
