-- The conformed lines of 2025-06-16.
SELECT * FROM conformed WHERE sale_date = DATE '2025-06-16'
