"""Balanced sharding that keeps equal texts together.

Documents with equal texts are linked, and balanced label propagation brings them
together: they start in shards given by their ids, and in each round every group of
linked documents asks for the shard that holds most of its bytes. Moves are granted,
the largest groups first, as far as the quota of the shard allows, where bytes that
leave make room for others. A group larger than a shard gathers in a few.
Groups that found no room stay whole: the large ones go to the emptiest shards, and
the others, with the documents without copies, fill each shard up to the same number
of bytes, the small ones last, so that shards end within about one small document of
each other if there are enough of these. All steps are Spark joins and aggregates;
only sums for each shard, and the large groups that found no room, pass through the
session's own process.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from switchyard.llm.tables import saved

SLICES = 1024  # of units by hash; running sums are kept for each slice
LARGE = 64  # groups of more than this fraction of a shard are placed one by one
PIECES = 8  # for each shard, into which a group is dealt at first
ROUNDS = 6
LINKED_SHARE = 0.98  # of a shard that linked documents may fill; the rest evens out the shards
SPLIT_SHARE = 0.88  # of a shard that a part of a split group fills
UNIT = ["hub", "piece"]  # what is placed as one; piece is -1 for a whole group


def _pick(values: list[float], index: Column) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), index + 1)


def _loads(placed: DataFrame, shards: int) -> list[int]:
    found = dict(placed.groupBy("shard").agg(F.sum("size")).collect())
    return [int(found.get(s, 0)) for s in range(shards)]


def _within(units: DataFrame, shard: str, allowed: list[float]) -> DataFrame:
    """(``shard``, turn) of the slices of ``units``, the largest groups first, that fit into what each shard is allowed."""
    asked = units.groupBy(shard, "turn").agg(F.sum("size").alias("asked"))
    upto = F.sum("asked").over(Window.partitionBy(shard).orderBy("turn"))
    return asked.withColumn("upto", upto).where(F.col("upto") <= _pick(allowed, F.col(shard))).select(shard, "turn")


def _allowances(moves: list[tuple[int, int, int]], loads: list[int], quota: float) -> list[float]:
    """How many bytes each shard can take in, given (from, to, bytes) of all wanted moves and what then leaves it."""
    asked = [sum(size for _, to, size in moves if to == s) for s in range(len(loads))]
    share = [1.0] * len(loads)
    for _ in range(100):
        leaving = [sum(size * share[to] for start, to, size in moves if start == s) for s in range(len(loads))]
        allowed = [max(0.0, quota - load + gone) for load, gone in zip(loads, leaving)]
        share = [min(1.0, a / max(1, b)) for a, b in zip(allowed, asked)]
    return allowed


def _propagate(pieces: DataFrame, shards: int, quota: float) -> DataFrame:
    """Moves the pieces of each group to the shards that hold most of it, in rounds, as the quotas allow."""
    group = Window.partitionBy("hub")
    for turn in range(ROUNDS):
        loads = _loads(pieces, shards)
        held = pieces.groupBy("hub", "shard", "needed").agg(F.sum("size").alias("held"))
        # Among shards with about as much of the group, the emptier one is better; chance keeps groups from all choosing the same.
        chance = F.pmod(F.xxhash64("hub", "shard", F.lit(turn)), F.lit(1000)) / 5000
        score = F.col("held") / F.sum("held").over(group) + chance - _pick(loads, F.col("shard")) / max(quota, 1)
        held = held.withColumn("score", score).withColumn("rank", F.row_number().over(group.orderBy(F.desc("score"), "shard")))
        targets = held.where("rank <= needed").select("hub", "rank", F.col("shard").alias("target"))
        movers = pieces.join(held.where("rank > needed").select("hub", "shard"), ["hub", "shard"])
        movers = movers.withColumn("rank", (F.pmod("piece", "needed") + 1).cast("int")).join(targets, ["hub", "rank"])
        movers = saved(movers.select(*UNIT, "size", "turn", "shard", "target"), "shard-moves")
        moves = [tuple(r) for r in movers.groupBy("shard", "target").agg(F.sum("size")).collect()]
        if not moves:
            break
        granted = _within(movers, "target", _allowances(moves, loads, quota))
        moved = movers.join(F.broadcast(granted), ["target", "turn"]).select(*UNIT, "target")
        pieces = saved(pieces.join(moved, UNIT, "left").withColumn("shard", F.coalesce("target", "shard")).drop("target"), "shard-round")
    return pieces


def _place_large(units: DataFrame, loads: list[int]) -> DataFrame:
    """Units that take a noticeable part of a shard, the largest first, each in the emptiest shard."""
    loads, rows = list(loads), []
    for hub, piece, size in units.orderBy(F.desc("size"), *UNIT).select(*UNIT, "size").collect():
        shard = min(range(len(loads)), key=lambda s: (loads[s], s))
        rows.append((hub, piece, size, shard))
        loads[shard] += size
    return units.sparkSession.createDataFrame(rows, "hub long, piece int, size long, shard int")


def _fill(free: DataFrame, placed: DataFrame, shards: int) -> DataFrame:
    """Puts ``free`` units, laid end to end by hash, where bytes are missing to an equal level."""
    loads = _loads(placed, shards)
    new, n_free = free.agg(F.sum("size"), F.count("*")).first()
    new = new or 0
    # The level at which the emptiest shards take in all new bytes.
    rising, level = sorted(loads), 0.0
    for n in range(1, shards + 1):
        level = (sum(rising[:n]) + new) / n
        if n == shards or level <= rising[n]:
            break
    rows, at = [], 0.0
    for s, load in enumerate(loads):
        if level > load:
            rows.append((s, at, at + level - load))
            at += level - load
    if not rows:
        rows = [(0, 0.0, 1.0)]
    ends = F.array(*(F.lit(float(b)) for _, _, b in rows[:-1])).cast("array<double>")
    names = F.array(*(F.lit(s) for s, _, _ in rows))
    parts = max(SLICES, n_free // 20_000)
    free = free.withColumn("slice", F.pmod(F.xxhash64("hub"), F.lit(parts)))
    before = free.groupBy("slice").agg(F.sum("size").alias("bytes"))
    before = before.withColumn("before", F.sum("bytes").over(Window.orderBy("slice")) - F.col("bytes")).drop("bytes")
    within = F.sum("size").over(Window.partitionBy("slice").orderBy(*UNIT)) - F.col("size") / 2
    place = free.join(before, "slice").withColumn("place", F.col("before") + within)
    return place.withColumn("shard", F.element_at(names, F.size(F.filter(ends, lambda e: e <= F.col("place"))) + 1)).select(*UNIT, "size", "shard")


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every document.

    ``size`` is the UTF-8 length of the text plus 1; a null text counts as empty.
    ``law`` is ``bytes``: shards have nearly equal sums of ``size``. ``slot``
    numbers the documents of a shard from 0 without gaps. ``grown_shard`` is null,
    since under this law another shard would take documents from all others and
    move more. Rows without a ``doc_id`` are left out, and rows that
    repeat one give one row; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    nodes = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hash"),
    )
    nodes = saved(nodes.where("doc_id is not null").dropDuplicates(["doc_id"]), "shard-nodes")
    total, n = nodes.agg(F.sum("size"), F.count("*")).first()
    mean, room = (total or 0) / max(1, n), (total or 0) / shards
    groups = nodes.groupBy("hash", "text_crc32", "size").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    groups = groups.withColumn("group_bytes", F.col("n") * F.col("size")).drop("n")
    piece = F.pmod(F.xxhash64("doc_id"), F.lit(shards * PIECES)).cast("int")
    nodes = nodes.join(groups, ["hash", "text_crc32", "size"], "left").drop("hash")
    nodes = saved(nodes.withColumn("piece", piece).withColumn("linked", F.col("hub").isNotNull()).withColumn("hub", F.coalesce("hub", "doc_id")), "shard-nodes")

    fits = F.col("group_bytes") <= room
    needed = F.when(fits, 1).otherwise(F.least(F.lit(shards), F.ceil(F.col("group_bytes") / (SPLIT_SHARE * max(room, 1))))).cast("int")
    by_hash = F.pmod(F.when(fits, F.xxhash64("hub")).otherwise(F.xxhash64(*UNIT)), F.lit(SLICES))
    turn = by_hash - F.floor(F.log2("group_bytes")) * SLICES
    pieces = nodes.where("linked").groupBy(*UNIT, "group_bytes").agg(F.sum("size").alias("size"))
    pieces = pieces.select(*UNIT, "size", needed.alias("needed"), turn.alias("turn"), F.pmod("piece", F.lit(shards)).cast("int").alias("shard"))
    pieces = _propagate(saved(pieces, "shard-round"), shards, LINKED_SHARE * room)

    # Groups that are together and within the quota stay where they are; the others are placed anew, as wholes.
    whole = F.when(F.col("needed") == 1, -1).otherwise(F.col("piece")).alias("piece")
    units = pieces.groupBy("hub", whole, "turn").agg(F.sum("size").alias("size"), F.min("shard").alias("shard"), F.max("shard").alias("last"))
    stay = _within(units.where("shard = last"), "shard", [LINKED_SHARE * room] * shards).withColumn("stays", F.lit(True))
    units = saved(units.join(F.broadcast(stay), ["shard", "turn"], "left").withColumn("stays", F.col("stays").isNotNull() & (F.col("shard") == F.col("last"))), "shard-units")
    placed, rest = units.where("stays").select(*UNIT, "size", "shard"), units.where("not stays").select(*UNIT, "size")
    large = F.col("size") * LARGE > room
    placed = placed.union(_place_large(rest.where(large), _loads(placed, shards)))
    free = nodes.where("not linked").select(*UNIT, "size").union(rest.where(~large))
    for now in (F.col("size") > 4 * mean, (F.col("size") > mean / 2) & (F.col("size") <= 4 * mean), F.col("size") <= mean / 2):
        placed = saved(placed.union(_fill(free.where(now), placed, shards)), "shard-fill")

    of_groups = placed.where("piece = -1").select("hub", "shard").join(pieces.where("needed = 1").select(*UNIT), "hub").select(*UNIT, "shard")
    placed = nodes.select("doc_id", *UNIT).join(placed.where("piece >= 0").select(*UNIT, "shard").union(of_groups), UNIT)
    placed = saved(placed.select("doc_id", "shard"), "shard-fill")
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(max(SLICES, n // 100_000))))
    counts = placed.groupBy("shard", "slice").count()
    counts = counts.withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col("count")).drop("count")
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id")) - 1
    slots = placed.join(counts, ["shard", "slice"]).select("doc_id", "shard", (F.col("before") + within).alias("slot"))
    return nodes.join(slots, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
