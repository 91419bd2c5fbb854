"""Runnable jobs. Each takes a SparkSession and the folder holding the tables
(``flat_lines.parquet``, ``dim_customer.parquet`` ...) and returns a DataFrame."""
