-- Share of lines where original_price equals catalog_price.
SELECT count(*) FILTER (WHERE original_price = catalog_price) AS matches, count(*) AS rows,
       100.0 * count(*) FILTER (WHERE original_price = catalog_price) / nullif(count(*), 0) AS match_pct,
       round_even(100.0 * count(*) FILTER (WHERE original_price = catalog_price) / nullif(count(*), 0), 0) AS match_pct_rounded
FROM conformed
