-- DuckDB view text of the conformed sale lines over the raw table flat_lines:
-- missing-value text to NULL, dates and money parsed, bad = sorted unparsed columns;
-- checked adds rejected, true when a load would refuse the line.
conformed_text AS (
  SELECT
    item_id,
    sale_id,
    CASE WHEN sale_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE sale_date END AS sale_date,
    customer_id,
    CASE WHEN first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE first_name END AS first_name,
    CASE WHEN last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE last_name END AS last_name,
    CASE WHEN email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE email END AS email,
    CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE gender END AS gender,
    CASE WHEN age_range IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE age_range END AS age_range,
    CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE country END AS country,
    CASE WHEN signup_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE signup_date END AS signup_date,
    product_id,
    CASE WHEN product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE product_name END AS product_name,
    CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE category END AS category,
    CASE WHEN brand IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE brand END AS brand,
    CASE WHEN color IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE color END AS color,
    CASE WHEN size IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE size END AS size,
    CASE WHEN catalog_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE catalog_price END AS catalog_price,
    CASE WHEN cost_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE cost_price END AS cost_price,
    CASE WHEN channel IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE channel END AS channel,
    CASE WHEN channel_campaigns IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE channel_campaigns END AS channel_campaigns,
    quantity,
    CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN original_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE original_price END AS original_price,
    CASE WHEN discount_applied IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE discount_applied END AS discount_applied,
    CASE WHEN discount_percent IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE discount_percent END AS discount_percent,
    discounted,
    CASE WHEN item_total IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE item_total END AS item_total,
    CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE total_amount END AS total_amount,
    src_file, src_row, landed_at
  FROM flat_lines
),
conformed AS (
  SELECT
    item_id,
    sale_id,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS sale_date,
    customer_id,
    first_name,
    last_name,
    email,
    gender,
    age_range,
    country,
    CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
    product_id,
    product_name,
    category,
    brand,
    color,
    size,
    CASE WHEN regexp_full_match(trim(catalog_price), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(catalog_price), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END AS catalog_price,
    CASE WHEN regexp_full_match(trim(cost_price), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(cost_price), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END AS cost_price,
    channel,
    channel_campaigns,
    quantity,
    CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(unit_price), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END AS unit_price,
    CASE WHEN regexp_full_match(trim(original_price), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(original_price), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END AS original_price,
    CASE WHEN regexp_full_match(trim(discount_applied), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(discount_applied), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END AS discount_applied,
    discount_percent,
    discounted,
    CASE WHEN regexp_full_match(trim(item_total), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(item_total), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END AS item_total,
    CASE WHEN regexp_full_match(trim(total_amount), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(total_amount), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END AS total_amount,
    src_file, src_row, landed_at,
    list_filter([CASE WHEN catalog_price IS NOT NULL AND CASE WHEN regexp_full_match(trim(catalog_price), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(catalog_price), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END IS NULL THEN 'catalog_price' END, CASE WHEN cost_price IS NOT NULL AND CASE WHEN regexp_full_match(trim(cost_price), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(cost_price), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END IS NULL THEN 'cost_price' END, CASE WHEN discount_applied IS NOT NULL AND CASE WHEN regexp_full_match(trim(discount_applied), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(discount_applied), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END IS NULL THEN 'discount_applied' END, CASE WHEN item_total IS NOT NULL AND CASE WHEN regexp_full_match(trim(item_total), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(item_total), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END IS NULL THEN 'item_total' END, CASE WHEN original_price IS NOT NULL AND CASE WHEN regexp_full_match(trim(original_price), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(original_price), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END IS NULL THEN 'original_price' END, CASE WHEN sale_date IS NOT NULL AND CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S') AS DATE) END IS NULL THEN 'sale_date' END, CASE WHEN signup_date IS NOT NULL AND CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END IS NULL THEN 'signup_date' END, CASE WHEN total_amount IS NOT NULL AND CASE WHEN regexp_full_match(trim(total_amount), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(total_amount), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END IS NULL THEN 'total_amount' END, CASE WHEN unit_price IS NOT NULL AND CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(trim(unit_price), '^(-?[0-9]+\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) END IS NULL THEN 'unit_price' END], lambda x: x IS NOT NULL) AS bad
  FROM conformed_text
),
checked AS (
  SELECT *, (item_id IS NULL OR sale_id IS NULL OR sale_date IS NULL OR customer_id IS NULL OR product_id IS NULL
             OR quantity IS NULL OR unit_price IS NULL OR item_total IS NULL OR len(bad) > 0
             OR length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 150 OR length(gender) > 50
             OR length(age_range) > 20 OR length(country) > 100 OR length(product_name) > 255 OR length(category) > 100
             OR length(brand) > 100 OR length(color) > 50 OR length(size) > 20 OR length(channel) > 100
             OR length(channel_campaigns) > 100 OR length(discount_percent) > 10) AS rejected
  FROM conformed
)
