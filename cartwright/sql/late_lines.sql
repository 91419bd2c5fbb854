-- Lines landed after the scheduled load of their date (D + 1 day, 02:00).
SELECT src_file, src_row, item_id, sale_date, landed_at,
       epoch_us(landed_at - (CAST(sale_date AS TIMESTAMP) + INTERVAL 26 HOUR)) / 3.6e9 AS delay_hours
FROM conformed
WHERE sale_date IS NOT NULL AND landed_at > CAST(sale_date AS TIMESTAMP) + INTERVAL 26 HOUR
