"""Query entry points: each takes a SparkSession and a raw Parquet directory and returns a DataFrame.

Queries that persist data also accept `output`, the root of the target table store. If omitted,
they use a scratch store scoped to the application's lifetime.
"""
