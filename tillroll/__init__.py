"""tillroll: a retail electronics warehouse built as PySpark jobs.

The package lands, conforms and historizes the star schema of a retail
warehouse (five dimensions, three facts), checks its quality, masks personal
data, audits access and serves the daily sales, product performance and
inventory views with exact decimal arithmetic.

Every job is a function from DataFrames to a DataFrame, so Catalyst sees the
whole plan: filters reach the Parquet scan, columns are pruned, and joins and
aggregations are planned (and re-planned by adaptive execution) by Spark.
Only ``sources`` and ``streaming`` touch storage.
"""

__all__ = ["session"]
