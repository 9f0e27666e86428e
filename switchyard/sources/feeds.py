"""Readers of the stored telemetry tables.

The queue and traffic feeds hold one row per received record. A repeated
delivery shows up as a second, identical row with the same ``seq``; the
operators remove such copies where they would change a result (sums and
counts), and leave them where they cannot (max, min, latest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUEUE_FEED = "queue_feed"
TRAFFIC_FEED = "traffic_feed"
CAPTURE_FILES = "capture_files"
ROUTE_REQUESTS = "route_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of ``tables_dir`` by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def queue_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QUEUE_FEED)


def traffic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRAFFIC_FEED)


def both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both feeds in one table, tagged with ``feed``; ``seq`` is unique across them."""
    from pyspark.sql import functions as F

    q = queue_feed(spark, tables_dir).withColumn("feed", F.lit("queue"))
    t = traffic_feed(spark, tables_dir).withColumn("feed", F.lit("traffic"))
    return q.unionByName(t)


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROUTE_REQUESTS)


def capture_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CAPTURE_FILES)
