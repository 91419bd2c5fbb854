-- Every landed line typed, with its unparsed columns.
SELECT * FROM conformed
