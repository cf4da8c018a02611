"""Jobs over the stored web pages of the patent office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patent_spark.sources import pages
from patent_spark.sources.tables import read_table


def class_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and subclasses of all stored class schedules, to describe class codes in reports."""
    return pages.class_schedules(read_table(spark, data_dir, "class_page"))


def result_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of all stored legacy result listings, with the total that each search reported."""
    return pages.result_listings(read_table(spark, data_dir, "listing_page"))
