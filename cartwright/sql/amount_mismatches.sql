-- Lines more than a cent off quantity x unit price.
SELECT src_file, src_row, item_id, quantity, unit_price, item_total,
       CAST(quantity AS DECIMAL(10,0)) * unit_price AS item_total_calc,
       item_total - CAST(quantity AS DECIMAL(10,0)) * unit_price AS gap
FROM conformed
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND item_total IS NOT NULL
  AND abs(item_total - CAST(quantity AS DECIMAL(10,0)) * unit_price) > 0.01
