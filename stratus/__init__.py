"""stratus: hourly sensor observations on Spark.

Ingest, validate and query timestamped weather observations with DataFrames,
Spark SQL and Structured Streaming.  Every job is a plain function that takes a
SparkSession (and table locations or DataFrames) and returns a DataFrame, so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["schema", "session"]
