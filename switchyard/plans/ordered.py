"""Order-dependent plans that stay balanced when one key is hot.

The monitor's results depend on arrival order per interface: the latest
speed before a sample, a running maximum, the last n points. The textbook
form is a window partitioned by interface, but that sends every row of an
interface to one task, and one interface may hold a large share of all
rows. The plans here split each key into contiguous ranges of the
ordering column ("buckets"), do the ordered work inside ``(key, bucket)``,
and carry state across buckets through a small per-``(key, bucket)``
summary table. Work per task is bounded by the bucket size, not the key
size.

``last_n`` uses a ranking window with a filter, which Spark plans as a
partial top-n on the map side (``WindowGroupLimit``) before the shuffle,
so at most n rows per key and input partition cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a bucket in units of the ordering column. Rows are (nearly) unique
# per key and unit, so this also bounds the rows of a (key, bucket) group.
DEFAULT_SPAN = 1 << 20


def bucket_column(order_col: str, span: int = DEFAULT_SPAN) -> Column:
    """The number of the ``span``-wide range that ``order_col`` falls in.

    The width is fixed, so a few outlying values, such as a time of 0, get
    buckets of their own instead of stretching all others.
    """
    return F.floor(F.col(order_col) / F.lit(span)).cast("long")


def asof_latest(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    value: str,
    order: Sequence[str] = ("seq", "pos"),
    out: str = "asof",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """For every fact row, the ``value`` struct of the latest version before it.

    Versions and facts carry ``key`` and the ordering columns ``order``
    (the first is the bucketed one). A fact takes the version with the
    largest ``order`` that sorts before it; ``value`` must be a non-NULL
    struct column of ``versions`` so that a version without a field still
    replaces the previous one. Facts before any version get NULL.

    Plan: union facts and versions, forward-fill inside ``(key, bucket)``;
    facts whose bucket holds no earlier version take the last version of
    the nearest earlier bucket from a small per-bucket summary.
    """
    first = order[0]
    b = bucket_column(first, span)
    ordering = [F.col(c) for c in order]
    vcols = versions.select(key, *order, F.col(value).alias("_v"))
    fcols = facts.select("*", F.lit(None).cast(vcols.schema["_v"].dataType).alias("_v"))
    tagged = fcols.withColumn("_is_fact", F.lit(True)).unionByName(
        vcols.withColumn("_is_fact", F.lit(False)), allowMissingColumns=True
    )
    tagged = tagged.withColumn("_b", b)
    w = Window.partitionBy(key, "_b").orderBy(*ordering, "_is_fact").rowsBetween(Window.unboundedPreceding, 0)
    filled = tagged.withColumn("_in", F.last("_v", ignorenulls=True).over(w)).where("_is_fact")

    # Last version of each (key, bucket), and for each bucket the last one of
    # any earlier bucket.
    last_in_bucket = vcols.withColumn("_b", b).groupBy(key, "_b").agg(
        F.max_by("_v", F.struct(*ordering)).alias("_bv")
    )
    fact_buckets = filled.where(F.col("_in").isNull()).select(key, "_b").distinct()
    marks = fact_buckets.select(key, "_b", F.lit(None).cast(last_in_bucket.schema["_bv"].dataType).alias("_bv"),
                                F.lit(True).alias("_need")).unionByName(
        last_in_bucket.withColumn("_need", F.lit(False))
    )
    wc = Window.partitionBy(key).orderBy("_b", F.col("_need").desc()).rowsBetween(Window.unboundedPreceding, 0)
    carry = (
        marks.withColumn("_carry", F.last("_bv", ignorenulls=True).over(wc))
        .where("_need")
        .select(key, "_b", "_carry")
    )
    joined = filled.join(carry, [key, "_b"], "left")
    return joined.withColumn(out, F.coalesce("_in", "_carry")).drop("_v", "_in", "_carry", "_b", "_is_fact")


def running_total(
    df: DataFrame,
    key: str,
    order_col: str,
    values: dict[str, str],
    how: str,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Running ``how`` ("sum" or "max") of each column in ``values`` per ``key`` by ``order_col``.

    ``values`` maps input column to output column. Each row's result covers
    all rows of its key with an ``order_col`` up to its own (rows must be
    unique per key and ``order_col``).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    b = bucket_column(order_col, span)
    d = df.withColumn("_b", b)
    w = Window.partitionBy(key, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    for src, dst in values.items():
        d = d.withColumn(f"_in_{dst}", agg(src).over(w))
    per_bucket = d.groupBy(key, "_b").agg(*[agg(src).alias(f"_bt_{dst}") for src, dst in values.items()])
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_b", *[agg(f"_bt_{dst}").over(wb).alias(f"_c_{dst}") for dst in values.values()])
    joined = d.join(carry, [key, "_b"], "left")
    for dst in values.values():
        inner, before = F.col(f"_in_{dst}"), F.col(f"_c_{dst}")
        if how == "sum":
            res = inner + F.coalesce(before, F.lit(0))
        else:
            res = F.greatest(inner, before)
        joined = joined.withColumn(dst, res)
    drop = [c for c in joined.columns if c.startswith(("_in_", "_c_")) or c == "_b"]
    return joined.drop(*drop)


def with_switch(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Adds ``_open`` and ``_was_open``: the state (1 or 0) of each key's switch after and before each row.

    A row sets the switch to ``_set`` unless that is null, or turns it around if ``_toggle``
    is 1. It is 0 at first. ``_b`` numbers the ranges in which ``order`` is worked through.

    A range of rows maps the state before it to one after it: the last value set in it,
    turned around by the toggles since. Ranges are composed in order.
    """
    inside = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    s = df.withColumn("_toggles", F.sum("_toggle").over(inside))
    mark = F.when(F.col("_set").isNotNull(), (F.col("_set") + F.col("_toggles")) % 2)
    s = s.withColumn("_mark", F.last(mark, ignorenulls=True).over(inside))
    ranges = s.groupBy(key, "_b").agg(F.max_by(F.struct("_mark", "_toggles"), F.struct(*order)).alias("_end")).select(key, "_b", "_end.*")
    # A range without a fixed state only turns around what it is given.
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("_sum", F.sum("_toggles").over(before))
    fixed = F.when(F.col("_mark").isNotNull(), (F.col("_mark") + F.col("_toggles") + F.col("_sum")) % 2)
    after = (F.coalesce(F.last(fixed, ignorenulls=True).over(before), F.lit(0)) + F.col("_sum")) % 2
    ranges = ranges.withColumn("_after", after)
    carried = ranges.select(key, "_b", F.coalesce(F.lag("_after").over(Window.partitionBy(key).orderBy("_b")), F.lit(0)).alias("_carried"))
    s = s.join(carried, [key, "_b"])
    s = s.withColumn("_open", ((F.coalesce("_mark", "_carried") + F.col("_toggles")) % 2).cast("int"))
    previous = F.lag("_open").over(Window.partitionBy(key, "_b").orderBy(*order))
    return s.withColumn("_was_open", F.coalesce(previous, F.col("_carried")).cast("int"))


def last_n(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    n: int | None,
) -> DataFrame:
    """Rows of the last ``n`` distinct ``order`` values per ``key``; ``n=None`` keeps all.

    ``dense_rank`` rather than ``row_number`` keeps exact copies of a row
    together, so copies cannot push a real row out of the last n; copies are
    removed after the limit, on at most n rows per key.
    """
    if n is None:
        return df.dropDuplicates([key, *order])
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return (
        df.withColumn("_rk", F.dense_rank().over(w))
        .where(F.col("_rk") <= n)
        .drop("_rk")
        .dropDuplicates([key, *order])
    )


def ordered_lists(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, one array per value column, oldest first by ``order``."""
    pts = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])))
    agg = df.groupBy(key).agg(pts.alias("_pts"))
    return agg.select(key, *[F.transform("_pts", _field(v)).alias(v) for v in values])


def _field(name: str):
    return lambda p: p[name]
