"""cartwright: profile, normalize and load e-commerce sale lines with Spark.

A flat feed of sale lines (one row per line of a basket, with customer,
product and sale attributes repeated on every line) is typed, profiled,
split into four keyed tables (customers, products, sales, sale items) and
kept current by idempotent upserts, with key and referential checks.
Everything is expressed with the DataFrame API so Catalyst plans it.
"""

__version__ = "0.1.0"
