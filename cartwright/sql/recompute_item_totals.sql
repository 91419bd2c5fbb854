-- Stored and recomputed line totals.
SELECT src_file, src_row, item_id, item_total, CAST(quantity AS DECIMAL(10,0)) * unit_price AS item_total_calc FROM conformed
