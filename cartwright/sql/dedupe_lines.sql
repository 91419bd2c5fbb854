-- The last version of every item in file order.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY landed_at DESC, src_file DESC, src_row DESC) AS rn FROM conformed
) WHERE rn = 1
