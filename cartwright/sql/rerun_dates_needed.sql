-- Dates with late lines.
SELECT sale_date, count(*) AS late_rows, max(landed_at) AS last_landed_at, count(DISTINCT src_file) AS late_files
FROM conformed
WHERE sale_date IS NOT NULL AND landed_at > CAST(sale_date AS TIMESTAMP) + INTERVAL 26 HOUR
GROUP BY sale_date
