-- Per sale date, lines breaking each rule.
SELECT sale_date, count(*) AS rows, count(*) FILTER (WHERE rejected) AS rejected_rows,
       count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND item_total IS NOT NULL
                        AND abs(item_total - CAST(quantity AS DECIMAL(10,0)) * unit_price) > 0.01) AS amount_mismatches,
       count(*) FILTER (WHERE (CAST(trim(replace(discount_percent, '%', '')) AS DOUBLE) > 0 AND discounted = 0)
                           OR (CAST(trim(replace(discount_percent, '%', '')) AS DOUBLE) = 0 AND discounted = 1)) AS flag_mismatches,
       count(*) FILTER (WHERE first_name IS NULL) AS missing_first_name,
       count(*) FILTER (WHERE email IS NULL) AS missing_email,
       count(*) FILTER (WHERE rejected) = 0 AS loadable
FROM checked WHERE sale_date IS NOT NULL GROUP BY sale_date
