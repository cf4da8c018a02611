"""Patent analytics on Apache Spark.

Plain functions over DataFrames: ingest of landed patent-office files,
column expressions for ids and names, reusable operators (class matrices,
event timelines, group contrasts, flows, text statistics) and ready-made
jobs in :mod:`patent_spark.plans` that read a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
