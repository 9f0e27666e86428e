"""Alerts on queueing delay: raised at an interface's high threshold, cleared at its low one.

A run of records is worked through from where each interface stood before it, and
leaves where it stands after. So a stream gives the same alerts however its records
are split into batches, and what it keeps is one row per interface.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.ordered import DEFAULT_SPAN, asof_latest, bucket_column, with_switch
from .queues import latency_us
from .records import entries, is_interface_announcement, is_sample

# Where an interface stands: its last record, what it last announced, and whether an alert is open.
STATE = "interface string, seq long, pos int, speed long, high long, low long, alert int"


def delay_rows(records: DataFrame) -> DataFrame:
    """Entries of samples, with their depth, and of interface announcements, with speed and thresholds."""
    fields = {
        "interface": "name", "queue_depth": "stats.queue_stats.queue_depth", "speed": "status.link.speed",
        "high": "status.queue_status.lt_high", "low": "status.queue_status.lt_low",
    }
    rows = entries(records, is_sample() | is_interface_announcement(), fields, "timestamp", "received_at")
    return rows.where("interface is not null").select(
        "interface", "seq", "pos", "received_at", is_sample().alias("is_sample"), F.coalesce("queue_depth", F.lit(0)).alias("queue_depth"), "speed", "high", "low"
    )


def new_rows(rows: DataFrame, states: DataFrame) -> DataFrame:
    """``delay_rows`` after each interface's last record in ``states``, each once.

    Others are copies, or came too late to change alerts already given.
    """
    through = states.select("interface", F.col("seq").alias("_through"))
    rows = rows.join(through, "interface", "left").where("_through is null or seq > _through").drop("_through")
    return rows.dropDuplicates(["seq", "pos"])


def alert_steps(rows: DataFrame, states: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """``steps_of_new`` for any ``delay_rows``."""
    return steps_of_new(new_rows(rows, states), states, span)


def steps_of_new(rows: DataFrame, states: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Each sample with the state of its interface's alert before and after it, and each announcement.

    ``rows`` are ``new_rows`` and ``states`` is as ``STATE``; ``rows`` are used several times,
    so they should be persisted. An interface's rows are worked through in ranges of ``span``
    of ``seq``. A sample is judged by what was announced before it. One that meets
    both thresholds, because they overlap, clears an open alert or else raises one.
    """
    limits = F.struct("speed", "high", "low").alias("limits")
    announced = rows.where("not is_sample").select("interface", "seq", "pos", limits).unionByName(states.select("interface", "seq", "pos", limits))
    samples = rows.where("is_sample").select("interface", "seq", "pos", "received_at", "is_sample", "queue_depth")
    samples = asof_latest(samples, announced, "interface", "limits", out="limits", span=span)
    samples = samples.withColumn("latency_us", latency_us("queue_depth", "limits.speed"))
    raises, clears = (F.coalesce(c, F.lit(False)) for c in (F.col("latency_us") >= F.col("limits.high"), F.col("latency_us") <= F.col("limits.low")))
    samples = samples.withColumn("_set", F.when(raises & ~clears, 1).when(clears & ~raises, 0)).withColumn("_toggle", (raises & clears).cast("int"))
    start = states.select("interface", "seq", "pos", F.col("alert").alias("_set"), F.lit(0).alias("_toggle"))
    steps = samples.unionByName(start, allowMissingColumns=True).withColumn("_b", bucket_column("seq", span))
    steps = with_switch(steps, "interface", ("seq", "pos")).select(
        "interface", "seq", "pos", "received_at", "is_sample", "latency_us", "limits", F.col("_was_open").alias("before"), F.col("_open").alias("after")
    )
    return steps.unionByName(announced, allowMissingColumns=True)


def alerts(steps: DataFrame) -> DataFrame:
    """One row per sample that raised or cleared an alert, with the threshold it met."""
    raised = F.col("after") == 1
    return steps.where("is_sample and before <> after").select(
        "seq", "pos", "interface", "received_at", F.when(raised, "raise").otherwise("clear").alias("action"),
        "latency_us", F.when(raised, F.col("limits.high")).otherwise(F.col("limits.low")).alias("threshold"),
    )


def last_states(steps: DataFrame) -> DataFrame:
    """Where each interface stands after ``steps``, as ``STATE``."""
    place, is_step = F.struct("seq", "pos"), F.col("after").isNotNull()

    def last(value: str, where: Column) -> Column:
        return F.max_by(value, F.when(where, place))

    found = steps.groupBy("interface").agg(
        F.max(place).alias("place"), last("after", is_step).alias("after"), last("limits", ~is_step).alias("limits")
    )
    return found.select("interface", "place.*", "limits.*", F.coalesce("after", F.lit(0)).alias("alert"))
