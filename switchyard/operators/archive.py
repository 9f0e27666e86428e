"""Day-partitioned archive of flattened sample entries.

Both feeds' sample entries are written once each (repeated deliveries of
a record removed) with their ``stats``, partitioned by the UTC day of the
record time. Writes use dynamic partition overwrite: rewriting a day
replaces exactly that day, so a rerun leaves the same rows and other days
are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import micros_to_ts
from .records import sample_entries


def archive_rows(queue: DataFrame, traffic: DataFrame) -> DataFrame:
    """Sample entries of both feeds, each once: ``feed, seq, pos, ts, interface, stats, day``."""

    def one(df: DataFrame, feed: str) -> DataFrame:
        return sample_entries(df, {"stats": "stats"}).select(
            F.lit(feed).alias("feed"), "seq", F.col("pos").cast("int").alias("pos"), "ts", "interface", "stats"
        )

    rows = one(queue, "queue").unionByName(one(traffic, "traffic")).distinct()
    return rows.withColumn("day", F.to_date("ts"))


def write_archive(rows: DataFrame, path: str) -> None:
    """Overwrites the days present in ``rows`` under ``path``; other days stay."""
    # No repartition by day: that would put a whole day in one task. Each
    # task writes its rows of every day it holds (sorted locally by day).
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def archive_summary(archive: DataFrame) -> DataFrame:
    """Records and entries per day and feed of an archive table."""
    return archive.groupBy("day", "feed").agg(
        F.count_distinct("seq").alias("n_records"), F.count(F.lit(1)).alias("n_entries")
    )


def archive_samples(queue: DataFrame, traffic: DataFrame, path: str) -> DataFrame:
    """Writes the archive under ``path`` and returns the summary of the days it wrote."""
    rows = archive_rows(queue, traffic)
    write_archive(rows, path)
    times = queue.select("timestamp").union(traffic.select("timestamp")).where("timestamp is not null")
    days = times.select(F.to_date(micros_to_ts("timestamp")).alias("day")).distinct()
    written = queue.sparkSession.read.schema(rows.schema).parquet(path)
    return archive_summary(written).join(days, "day", "left_semi")


# ---- reference SQL (DuckDB) ------------------------------------------------

SAMPLE_ARCHIVE_SQL = """
WITH d AS (SELECT DISTINCT feed, seq, pos, CAST(make_timestamp(timestamp) AS DATE) AS day FROM (
        SELECT 'queue' AS feed, seq, timestamp, unnest(range(len(interface))) AS pos FROM queue_feed WHERE timestamp IS NOT NULL
        UNION ALL
        SELECT 'traffic' AS feed, seq, timestamp, unnest(range(len(interface))) AS pos FROM traffic_feed WHERE timestamp IS NOT NULL))
SELECT day, feed, count(DISTINCT seq) AS n_records, count(*) AS n_entries FROM d GROUP BY day, feed
"""
