-- Latest variant of each customer by first occurrence in file order.
WITH variants AS (
  SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date,
         min((landed_at, src_file, src_row)) AS first_seen
  FROM conformed WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_seen DESC) AS rn FROM variants)
WHERE rn = 1
