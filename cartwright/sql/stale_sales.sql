-- Stored sales differing from the one-pass normalization of the lines.
WITH cur AS (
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
),
diffs AS (
  SELECT s.sale_id, unnest(list_filter([
    CASE WHEN s.sale_date IS DISTINCT FROM c.sale_date THEN 'sale_date' END,
    CASE WHEN s.customer_id IS DISTINCT FROM c.customer_id THEN 'customer_id' END,
    CASE WHEN s.channel IS DISTINCT FROM c.channel THEN 'channel' END,
    CASE WHEN s.channel_campaigns IS DISTINCT FROM c.channel_campaigns THEN 'channel_campaigns' END,
    CASE WHEN s.total_amount IS DISTINCT FROM c.total_amount THEN 'total_amount' END], lambda x: x IS NOT NULL)) AS col
  FROM fact_sale s JOIN cur c ON s.sale_id = c.sale_id
)
SELECT sale_id, list_sort(list_distinct(list(col))) AS columns FROM diffs GROUP BY sale_id
