-- Stored customers differing from their latest variant in the lines.
WITH variants AS (
  SELECT customer_id, first_name, last_name, email, gender, age_range, country, signup_date,
         min((landed_at, src_file, src_row)) AS first_seen
  FROM conformed WHERE customer_id IS NOT NULL GROUP BY ALL
),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_seen DESC) AS rn FROM variants) WHERE rn = 1),
diffs AS (
  SELECT s.customer_id, unnest(list_filter([
    CASE WHEN s.first_name IS DISTINCT FROM c.first_name THEN 'first_name' END,
    CASE WHEN s.last_name IS DISTINCT FROM c.last_name THEN 'last_name' END,
    CASE WHEN s.email IS DISTINCT FROM c.email THEN 'email' END,
    CASE WHEN s.gender IS DISTINCT FROM c.gender THEN 'gender' END,
    CASE WHEN s.age_range IS DISTINCT FROM c.age_range THEN 'age_range' END,
    CASE WHEN s.country IS DISTINCT FROM c.country THEN 'country' END,
    CASE WHEN s.signup_date IS DISTINCT FROM c.signup_date THEN 'signup_date' END], lambda x: x IS NOT NULL)) AS col
  FROM dim_customer s JOIN cur c ON s.customer_id = c.customer_id
)
SELECT customer_id, list_sort(list_distinct(list(col))) AS columns FROM diffs GROUP BY customer_id
