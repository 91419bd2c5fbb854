-- The first five lines in file order, ranked 1 to 5.
SELECT CAST(row_number() OVER (ORDER BY landed_at, src_file, src_row) AS INTEGER) AS rank, * EXCLUDE (bad)
FROM conformed ORDER BY landed_at, src_file, src_row LIMIT 5
