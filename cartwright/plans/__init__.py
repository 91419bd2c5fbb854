"""Load plans: daily, date-range, as-landed and requested-run upserts over a table store."""
