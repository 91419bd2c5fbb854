-- Sales table left by nightly runs that see only lines landed by D + 1 day, 02:00.
WITH flagged AS (SELECT * FROM checked WHERE sale_date BETWEEN DATE '2025-05-01' AND DATE '2025-07-31'
  AND landed_at <= CAST(sale_date AS TIMESTAMP) + INTERVAL 26 HOUR),
ok_dates AS (SELECT sale_date FROM flagged GROUP BY sale_date HAVING bool_or(rejected) = false),
good AS (SELECT * FROM flagged WHERE sale_date IN (SELECT sale_date FROM ok_dates)),
last_date AS (SELECT sale_id, max(sale_date) AS d FROM good GROUP BY sale_id),
day_lines AS (SELECT g.* FROM good g JOIN last_date l ON g.sale_id = l.sale_id AND g.sale_date = l.d),
variants AS (
  SELECT sale_id, sale_date, customer_id, channel, channel_campaigns, min((landed_at, src_file, src_row)) AS first_seen
  FROM day_lines GROUP BY ALL
),
winner AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY first_seen DESC) AS rn FROM variants) WHERE rn = 1),
totals AS (SELECT sale_id, CAST(coalesce(sum(item_total), 0) AS DECIMAL(10,2)) AS total_amount FROM day_lines GROUP BY sale_id),
batch AS (
  SELECT w.sale_id, w.sale_date, w.customer_id, w.channel, w.channel_campaigns, t.total_amount FROM winner w JOIN totals t USING (sale_id)
)
SELECT * FROM fact_sale f WHERE f.sale_id IS NULL OR f.sale_id NOT IN (SELECT sale_id FROM batch)
UNION ALL SELECT * FROM batch
