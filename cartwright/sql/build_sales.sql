-- Latest header variant of each sale (by first occurrence in file order) with its summed total.
WITH variants AS (
  SELECT sale_id, sale_date, customer_id, channel, channel_campaigns,
         min((landed_at, src_file, src_row)) AS first_seen
  FROM conformed WHERE sale_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY first_seen DESC) AS rn FROM variants
), totals AS (
  SELECT sale_id, CAST(coalesce(sum(item_total), 0) AS DECIMAL(10,2)) AS total_amount
  FROM conformed WHERE sale_id IS NOT NULL GROUP BY sale_id
)
SELECT r.sale_id, r.sale_date, r.customer_id, r.channel, r.channel_campaigns, t.total_amount
FROM ranked r JOIN totals t USING (sale_id) WHERE rn = 1
