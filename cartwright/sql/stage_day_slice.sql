-- The staged lines of 2025-06-16, read back unchanged.
SELECT * FROM conformed WHERE sale_date = DATE '2025-06-16'
