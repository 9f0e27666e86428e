"""Spark session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a shared
file system every executor can reach. Nothing is written to machine-local
temporary folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (which
# coalesces small shuffles, splits skewed join partitions and turns joins
# with a measured small side into broadcasts at run time).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "switchyard", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    b = (
        b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the one set with ``setCheckpointDir``, else the one that
    ``spark.checkpoint.dir`` names, else a folder in the session's warehouse,
    which is shared storage too.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the session's shared checkpoint folder and read again.

    This cuts the lineage: a lost executor costs the tasks it ran, not the whole job,
    and what is built on the result has a plan that starts from here.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
