"""Source data quality checks and audits of dropped rows, key collisions and join fan-out in the daily job."""
