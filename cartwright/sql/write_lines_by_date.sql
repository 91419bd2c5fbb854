-- Rows per sale-date partition (null dates in one partition).
SELECT sale_date, count(*) AS rows FROM conformed GROUP BY sale_date
