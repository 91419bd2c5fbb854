-- Sales table after loading 2025-06-16 with line totals recomputed as quantity x unit price.
WITH day AS (
  SELECT * REPLACE (CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) AS item_total)
  FROM checked WHERE sale_date = DATE '2025-06-16'
),
slice AS (SELECT * FROM day WHERE NOT EXISTS (SELECT 1 FROM day WHERE rejected)),
variants AS (
  SELECT sale_id, sale_date, customer_id, channel, channel_campaigns, min((landed_at, src_file, src_row)) AS first_seen
  FROM slice GROUP BY ALL
),
winner AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY first_seen DESC) AS rn FROM variants) WHERE rn = 1
),
totals AS (SELECT sale_id, CAST(coalesce(sum(item_total), 0) AS DECIMAL(10,2)) AS total_amount FROM slice GROUP BY sale_id),
batch AS (
  SELECT w.sale_id, w.sale_date, w.customer_id, w.channel, w.channel_campaigns, t.total_amount
  FROM winner w JOIN totals t USING (sale_id)
)
SELECT * FROM fact_sale f WHERE f.sale_id IS NULL OR f.sale_id NOT IN (SELECT sale_id FROM batch)
UNION ALL SELECT * FROM batch
