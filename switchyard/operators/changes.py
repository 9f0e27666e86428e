"""What happened to interfaces and devices over time: congestion episodes and inventory changes.

Both look at each name's rows in order, where one busy interface may have a large
share of all rows. So no window covers a whole name: the work is done in
ranges of fixed width (``plans/ordered.py``), and each range passes on one small row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import micros_to_ts
from ..plans.ordered import DEFAULT_SPAN, asof_latest, bucket_column, with_switch
from ..schema import DEVICE, INTERFACE, INTERFACE_KIND, SYSTEM
from .catalog import latest_interface_entries
from .records import ENTRY, interface_announcements, is_device_announcement

SECOND = 1_000_000


def congestion_episodes(q: DataFrame, announcements: DataFrame, span: int = DEFAULT_SPAN * SECOND) -> DataFrame:
    """Periods in which an interface's queue was congested by its last announced thresholds.

    An episode begins with a sample of at least ``dt_high`` bytes while none is open, and
    ends before the next one of at most ``dt_low``. Samples are taken by record
    time, then by arrival. An interface without both thresholds has none.

    A sample either opens (1), closes (0) or leaves things as they are (null), so the
    state after any run of samples is its last value that is not null. Where a
    sample does both, because ``dt_high`` is not above ``dt_low``, it opens if nothing is
    open and closes otherwise: it toggles. Such interfaces are rare
    misconfigurations; a toggle turns the state of what precedes it around, which
    counts of toggles since the last fixed state give.
    """
    limits = latest_interface_entries(announcements).select(
        "interface", F.col(f"{ENTRY}.status.queue_status.dt_high").alias("high"), F.col(f"{ENTRY}.status.queue_status.dt_low").alias("low")
    ).where("high is not null and low is not null")
    s = q.select("interface", "timestamp", "seq", "pos", "queue_depth").join(limits, "interface")
    opens, closes = F.col("queue_depth") >= F.col("high"), F.col("queue_depth") <= F.col("low")
    s = s.select(
        "interface", "timestamp", "seq", "pos", "queue_depth", bucket_column("timestamp", span).alias("_b"),
        F.when(opens & ~closes, 1).when(closes & ~opens, 0).alias("_set"), (opens & closes).cast("int").alias("_toggle"),
    )
    order = ("timestamp", "seq", "pos")
    s = with_switch(s, "interface", order)
    # An episode is numbered by how many have begun up to it, within the range and before.
    s = s.withColumn("_begins", ((F.col("_open") == 1) & (F.col("_was_open") == 0)).cast("int"))
    inside = Window.partitionBy("interface", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_number", F.sum("_begins").over(inside))
    earlier = Window.partitionBy("interface").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    begun = s.groupBy("interface", "_b").agg(F.sum("_begins").alias("_n")).select(
        "interface", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    s = s.join(begun, ["interface", "_b"]).withColumn("_number", F.col("_number") + F.col("_before"))
    # The sample that ends an episode has its number but is not open.
    member, ends = F.col("_open") == 1, (F.col("_open") == 0) & (F.col("_was_open") == 1)
    first = F.min(F.when(member, F.struct("timestamp", "seq", "pos")))
    episodes = s.where(member | ends).groupBy("interface", "_number").agg(
        first.alias("_first"),
        F.min(F.when(ends, F.col("timestamp"))).alias("_end"),
        F.count(F.when(member, 1)).alias("n_samples"),
        F.max(F.when(member, F.col("queue_depth"))).alias("peak_depth"),
    )
    return episodes.select(
        "_first.seq", "_first.pos", "interface", micros_to_ts("_first.timestamp").alias("started_at"), micros_to_ts("_end").alias("ended_at"),
        "n_samples", "peak_depth",
    )


def _fields(schema: T.StructType, skip: tuple[str, ...], path: str = "") -> dict[str, T.DataType]:
    """Dotted paths of all single fields and lists inside a message, with their types."""
    found = {}
    for field in schema:
        name = f"{path}{field.name}"
        if name in skip:
            continue
        if isinstance(field.dataType, T.StructType):
            found |= _fields(field.dataType, skip, f"{name}.")
        else:
            found[name] = field.dataType
    return found


def _as_text(value: Column, kind: T.DataType) -> Column:
    return F.to_json(value) if isinstance(kind, T.ArrayType) else value.cast("string")


def _changed_fields(messages: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """One row per field in which a message (``seq, pos, name, m``) differs from the one before it."""
    place = F.coalesce("pos", F.lit(0)).cast("long") * 2
    # An odd place sorts after the message itself, so each finds the one before it.
    versions = messages.select("name", "seq", (place + 1).alias("place"), "m")
    pairs = asof_latest(messages.withColumn("place", place), versions, "name", "m", ("seq", "place"), "old").where("old is not null")
    compared = [
        F.struct(F.lit(path).alias("field"), _as_text(F.col(f"old.{path}"), t).alias("old_value"), _as_text(F.col(f"m.{path}"), t).alias("new_value"))
        for path, t in _fields(schema, ("name", "stats")).items()
    ]
    rows = pairs.select("seq", "pos", F.lit(kind).alias("kind"), "name", F.explode(F.array(*compared)).alias("f"))
    return rows.where(~F.col("f.old_value").eqNullSafe(F.col("f.new_value"))).select("seq", "pos", "kind", "name", "f.*")


def inventory_changes(*feeds: DataFrame) -> DataFrame:
    """Every field that changed between successive announcements of a device or interface.

    Fields are named by their path in the message; values are given as text, lists as
    JSON, and an absent value differs from any other. Statistics are not compared. Only
    announcements are read, which are few next to the samples.
    """
    records = feeds[0].select("seq", "timestamp", "system", "interface")
    for feed in feeds[1:]:
        records = records.unionByName(feed.select(records.columns))
    devices = records.where(is_device_announcement()).select("seq", F.lit(None).cast("int").alias("pos"), F.col("system.name").alias("name"), F.col("system").alias("m"))
    interfaces = interface_announcements(records, None).select("seq", "pos", F.col("interface").alias("name"), F.col(ENTRY).alias("m"))
    # Copies of a delivery have the same seq.
    return _changed_fields(devices.dropDuplicates(["seq"]), DEVICE, SYSTEM).unionByName(
        _changed_fields(interfaces.dropDuplicates(["seq", "pos"]), INTERFACE_KIND, INTERFACE)
    )
