"""Plant telemetry analytics on Spark.

Motors on production lines publish JSON readings to a topic. This package parses and cleans
them, raises threshold alerts, computes per-device KPIs over event-time windows, keeps a curated
Parquet table, and tracks data quality, as batch jobs over an archived topic and as Structured
Streaming queries over a live one. Every transform is a ``DataFrame -> DataFrame`` function, so
the same code serves both.
"""

__version__ = "0.1.0"
