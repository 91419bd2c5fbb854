-- Customers table after loading 2025-06-16.
WITH day AS (SELECT * FROM checked WHERE sale_date = DATE '2025-06-16'),
slice AS (SELECT * FROM day WHERE NOT EXISTS (SELECT 1 FROM day WHERE rejected)),
variants AS (
  SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date,
         min((landed_at, src_file, src_row)) AS first_seen
  FROM slice GROUP BY ALL
),
batch AS (
  SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_seen DESC) AS rn FROM variants) WHERE rn = 1
)
SELECT * FROM dim_customer f WHERE f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM batch)
UNION ALL SELECT * FROM batch
