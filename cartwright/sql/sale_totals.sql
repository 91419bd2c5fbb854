-- Total of each sale over all its lines.
SELECT sale_id, CAST(coalesce(sum(item_total), 0) AS DECIMAL(10,2)) AS total_amount, count(*) AS lines
FROM conformed WHERE sale_id IS NOT NULL GROUP BY sale_id
