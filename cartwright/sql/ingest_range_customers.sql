-- Customers after daily loads of the span in date order; rejected dates skipped.
WITH flagged AS (SELECT * FROM checked WHERE sale_date BETWEEN DATE '2025-05-01' AND DATE '2025-07-31'),
ok_dates AS (SELECT sale_date FROM flagged GROUP BY sale_date HAVING bool_or(rejected) = false),
good AS (SELECT * FROM flagged WHERE sale_date IN (SELECT sale_date FROM ok_dates)),
last_date AS (SELECT customer_id, max(sale_date) AS d FROM good GROUP BY customer_id),
day_lines AS (SELECT g.* FROM good g JOIN last_date l ON g.customer_id = l.customer_id AND g.sale_date = l.d),
variants AS (
  SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date,
         min((landed_at, src_file, src_row)) AS first_seen
  FROM day_lines GROUP BY ALL
),
batch AS (
  SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_seen DESC) AS rn FROM variants) WHERE rn = 1
)
SELECT * FROM dim_customer f WHERE f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM batch)
UNION ALL SELECT * FROM batch
