-- Customers with several emails or countries.
SELECT customer_id, count(DISTINCT email) AS emails, count(DISTINCT country) AS countries,
       count(DISTINCT age_range) AS age_ranges
FROM conformed WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT email) > 1 OR count(DISTINCT country) > 1
