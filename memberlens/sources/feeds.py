"""Read the bronze feeds stored as Parquet, one dataset per feed under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.schemas import FEEDS


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC clock, adaptive execution, and a few tasks that list
    many folders each (by default a partitioned table takes one task for each folder).

    Feed times are UTC; hour, weekday and date parts are taken in the session
    zone, so it must be UTC for the parts to be right.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet dataset; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_feeds(spark: SparkSession, root: str, names=FEEDS) -> dict[str, DataFrame]:
    prepare_session(spark)
    return {name: read_table(spark, root, name) for name in names}
