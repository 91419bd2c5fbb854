-- Share of rows repeating an entity, per key column.
SELECT 'customer_id' AS key_column, count(DISTINCT customer_id) AS distinct_keys, count(*) AS rows,
       100.0 * (1 - count(DISTINCT customer_id) / nullif(count(*), 0)) AS redundancy_pct FROM conformed
UNION ALL
SELECT 'product_id', count(DISTINCT product_id), count(*), 100.0 * (1 - count(DISTINCT product_id) / nullif(count(*), 0)) FROM conformed
UNION ALL
SELECT 'sale_id', count(DISTINCT sale_id), count(*), 100.0 * (1 - count(DISTINCT sale_id) / nullif(count(*), 0)) FROM conformed
