-- Lines whose discounted flag contradicts the percent.
WITH p AS (
  SELECT src_file, src_row, item_id, discount_percent, discounted,
         CAST(trim(replace(discount_percent, '%', '')) AS DOUBLE) AS percent
  FROM conformed
)
SELECT src_file, src_row, item_id, discount_percent, percent, discounted FROM p
WHERE (percent > 0 AND discounted = 0) OR (percent = 0 AND discounted = 1)
