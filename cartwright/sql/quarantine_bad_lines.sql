-- Lines a load would refuse, with their sorted reason codes.
WITH r AS (
  SELECT src_file, src_row, item_id, list_sort(list_filter([
    CASE WHEN item_id IS NULL THEN 'null:item_id' END, CASE WHEN sale_id IS NULL THEN 'null:sale_id' END,
    CASE WHEN sale_date IS NULL THEN 'null:sale_date' END, CASE WHEN customer_id IS NULL THEN 'null:customer_id' END,
    CASE WHEN product_id IS NULL THEN 'null:product_id' END, CASE WHEN quantity IS NULL THEN 'null:quantity' END,
    CASE WHEN unit_price IS NULL THEN 'null:unit_price' END, CASE WHEN item_total IS NULL THEN 'null:item_total' END,
    CASE WHEN length(first_name) > 100 THEN 'length:first_name' END, CASE WHEN length(last_name) > 100 THEN 'length:last_name' END,
    CASE WHEN length(email) > 150 THEN 'length:email' END, CASE WHEN length(gender) > 50 THEN 'length:gender' END,
    CASE WHEN length(age_range) > 20 THEN 'length:age_range' END, CASE WHEN length(country) > 100 THEN 'length:country' END,
    CASE WHEN length(product_name) > 255 THEN 'length:product_name' END, CASE WHEN length(category) > 100 THEN 'length:category' END,
    CASE WHEN length(brand) > 100 THEN 'length:brand' END, CASE WHEN length(color) > 50 THEN 'length:color' END,
    CASE WHEN length(size) > 20 THEN 'length:size' END, CASE WHEN length(channel) > 100 THEN 'length:channel' END,
    CASE WHEN length(channel_campaigns) > 100 THEN 'length:channel_campaigns' END,
    CASE WHEN length(discount_percent) > 10 THEN 'length:discount_percent' END
  ], lambda x: x IS NOT NULL) || list_transform(bad, lambda b: 'type:' || b)) AS reasons
  FROM conformed
)
SELECT src_file, src_row, item_id, reasons FROM r WHERE len(reasons) > 0
