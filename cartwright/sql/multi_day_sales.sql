-- Sales whose lines carry several sale dates.
SELECT sale_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sale_date) AS dates, count(*) AS lines
FROM conformed WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(DISTINCT sale_date) >= 2
