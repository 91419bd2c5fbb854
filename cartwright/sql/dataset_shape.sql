-- Row and export column counts.
SELECT count(*) AS rows, 29 AS columns FROM flat_lines
