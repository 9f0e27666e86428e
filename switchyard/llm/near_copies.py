"""Similarity join of whole texts by the Jaccard similarity of their word shingles.

The join is size-aware. Small sets of shingles list their large subsets and
large sets enter inverted lists (see ``set_keys``), so that similar texts meet
under a common key without any pair being made. Texts that meet, directly or
through others, form a cluster; each cluster's texts go to one task, which
counts the exact overlap of every two by scanning the shingles' inverted lists.
Only tasks see pairs; what leaves them is one row per joined text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from switchyard.llm.set_keys import set_keys
from switchyard.llm.tables import components, saved, small_or_shuffled
from switchyard.llm.words import distinct_shingles, hash_spans, mix, text_blocks

CLUSTER_BLOCK = 4000  # texts compared in one task; larger clusters are compared block by block


def _shingle_sets(batch: pa.RecordBatch, width: int, lower: bool):
    """For each block of a batch: its ids, and the elements, owners and sizes of its sets."""
    ids = batch.column("doc_id")
    for i, j, texts in text_blocks(batch.column("text")):
        if lower:
            capital = (texts.data >= 65) & (texts.data <= 90)
            texts.data = texts.data + capital.astype(np.uint8) * np.uint8(32)
        start, end, text = texts.words()
        elements, owner = distinct_shingles(texts, hash_spans(texts.data, start, end), text, width)
        yield ids.slice(i, j - i), elements, owner, np.bincount(owner, minlength=j - i)


def _set_ids(elements: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each whole set, whatever the order of its elements."""
    total = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(mix(elements), out=total[1:])
    end = np.cumsum(size)
    return mix(total[end] - total[end - size] + size.astype(np.uint64)).view(np.int64)


def shingle_counts(docs: DataFrame, width: int, lower: bool = True) -> DataFrame:
    """(doc_id, n_shingles, set_id): the size of each text's set; equal sets have equal ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, elements, _, size in _shingle_sets(batch, width, lower):
                yield pa.record_batch([ids, pa.array(size), pa.array(_set_ids(elements, size))], ["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _met_in_block(key: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """One row per key and one per text that met a smaller one in this block, directly or through others.

    A key that many texts share so leaves a block once, and stands for the smallest
    text that its own ones are joined to. Rows of the second kind name that text as
    their ``hub`` and need no key; a hash of the text spreads them over tasks.
    """
    ids, doc = np.unique(doc, return_inverse=True)
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    shared = ~new
    shared[:-1] |= ~new[1:]
    met, begin = doc[shared], np.flatnonzero(new[shared])
    number = np.cumsum(new[shared]) - 1
    root = np.arange(len(ids))
    while len(met):
        lower = root.copy()
        np.minimum.at(lower, met, np.minimum.reduceat(root[met], begin)[number])
        lower = lower[lower]
        if np.array_equal(lower, root):
            break
        root = lower
    joined = np.flatnonzero(root != np.arange(len(ids)))
    keys = np.concatenate([key[new], mix(ids[joined].astype(np.uint64))]).view(np.int64)
    hub = pa.concat_arrays([pa.nulls(int(new.sum()), pa.int64()), pa.array(ids[root[joined]], pa.int64())])
    return pa.record_batch([pa.array(keys), pa.array(np.concatenate([ids[root[doc[new]]], ids[joined]])), hub], ["key", "doc_id", "hub"])


def _meeting_keys(docs: DataFrame, width: int, percent: int, lower: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, elements, owner, size in _shingle_sets(batch, width, lower):
                # Of equal sets in a block one is enough: they are joined by their set ids.
                first = np.zeros(len(size), bool)
                first[np.unique(_set_ids(elements, size), return_index=True)[1]] = True
                keep = first[owner]
                row, key = set_keys(elements[keep], owner[keep], len(size), percent)
                yield _met_in_block(key, ids.to_numpy()[row])

    return docs.select("doc_id", "text").mapInArrow(run, "key long, doc_id long, hub long")


def _links(elements: np.ndarray, owner: np.ndarray, size: np.ndarray, percent: int, part: np.ndarray | None) -> list[tuple[int, int]]:
    """(set, first set of its group) for all groups of two and more that similar pairs join.

    The pairs are found by scanning inverted lists.

    With ``part`` given, only pairs of sets from different parts are compared.
    """
    root = np.arange(len(size))  # sets are sorted by id, so a root is the smallest id of its group

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    _, token = np.unique(elements, return_inverse=True)
    order = np.argsort(token, kind="stable")
    holder, listed = owner[order], np.bincount(token)
    begin = np.concatenate([[0], np.cumsum(listed)])
    first = np.concatenate([[0], np.cumsum(size)])
    for a in range(len(size)):
        mine = token[first[a] : first[a + 1]]
        shared = mine[listed[mine] > 1]
        if not len(shared):
            continue
        count = listed[shared]
        at = np.repeat(begin[shared] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        common = np.bincount(holder[at], minlength=len(size))[a + 1 :]
        near = common * 100 >= (size[a] + size[a + 1 :] - common) * percent
        if part is not None:
            near &= part[a + 1 :] != part[a]
        for b in np.flatnonzero(near & (common > 0)) + a + 1:
            x, y = find(a), find(int(b))
            root[max(x, y)] = min(x, y)
    return [(i, r) for i in range(len(size)) if (r := find(i)) != i]


def _compare(width: int, percent: int, lower: bool):
    """Finds the links inside each group; rows come sorted by group."""

    def finish(group: list) -> pa.RecordBatch:
        ids = np.concatenate([g[0] for g in group])
        size = np.concatenate([g[2] for g in group])
        part = np.concatenate([g[3] for g in group])
        links = _links(np.concatenate([g[1] for g in group]), np.repeat(np.arange(len(size)), size), size, percent, part if len(set(part.tolist())) > 1 else None)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group = None, []
        for batch in batches:
            keys = batch.column("group").to_pylist()
            parts, row = batch.column("part").to_numpy(), 0
            for ids, elements, _, size in _shingle_sets(batch, width, lower):
                ids, end = ids.to_numpy(), np.cumsum(size)
                i = 0
                while i < len(ids):
                    j = i + 1
                    while j < len(ids) and keys[row + j] == keys[row + i]:
                        j += 1
                    if keys[row + i] != now and group:
                        yield finish(group)
                        group = []
                    now = keys[row + i]
                    group.append((ids[i:j], elements[end[i] - size[i] : end[j - 1]], size[i:j], parts[row + i : row + j]))
                    i = j
                row += len(ids)
        if group:
            yield finish(group)

    return run


def _comparison_groups(members: DataFrame) -> DataFrame:
    """(doc_id, group, part, blocks): the texts of each cluster, in groups small enough for a task.

    A cluster of more than ``CLUSTER_BLOCK`` texts is cut into blocks; each block
    is one group, and every two blocks are another, so all pairs are compared.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "component").withColumn("part", block)
    other = F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    return placed.select("id", "component", "part", "blocks", other).select(
        F.col("id").alias("doc_id"),
        F.concat_ws("-", "component", F.least("part", "other"), F.greatest("part", "other")).alias("group"),
        "part",
        "blocks",
    )


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Groups of near copies: one row (doc_id, n_shingles, component_id) per document.

    Two texts are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document itself included. Words end at
    ASCII white space; with ``lower``, A to Z count as a to z. A text with fewer
    words than ``width`` has them all as its one shingle. Texts that are null or
    without words are in no group but their own. Rows without a ``doc_id`` are left out; rows that
    repeat one are copies and give one row.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counts = saved(shingle_counts(docs, width, lower).dropDuplicates(["doc_id"]), "shingle-counts")
    equal = counts.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = counts.join(equal, ["set_id", "n_shingles"]).select("doc_id", "first_id")
    firsts = saved(firsts, "equal-sets")

    met = _meeting_keys(docs, width, percent, lower)
    least = F.min(F.when(F.col("hub").isNull(), F.col("doc_id"))).over(Window.partitionBy("key"))
    met = met.withColumn("hub", F.coalesce("hub", least)).where("hub <> doc_id")
    # A text's other hubs are joined to its smallest one instead; many texts have these pairs in common.
    low = F.min("hub").over(Window.partitionBy("doc_id"))
    met = met.select("doc_id", "hub").distinct().withColumn("low", low)
    met = met.select(F.when(F.col("hub") > F.col("low"), F.col("hub")).otherwise(F.col("doc_id")).alias("doc_id"), F.col("low").alias("hub"))
    met = saved(met.distinct(), "met")
    ends = met.join(firsts, "doc_id").select("hub", F.col("first_id").alias("a"))
    ends = ends.join(firsts.withColumnRenamed("doc_id", "hub"), "hub").select("a", F.col("first_id").alias("b"))
    groups = saved(_comparison_groups(components(ends)), "comparison-groups")

    texts = docs.select("doc_id", "text").join(small_or_shuffled(groups), "doc_id")
    texts = texts.repartition("group").sortWithinPartitions("group", "doc_id")
    links = texts.mapInArrow(_compare(width, percent, lower), "a long, b long")
    if groups.where("blocks > 1").isEmpty():
        joined = links.select(F.col("a").alias("first_id"), F.col("b").alias("component"))
    else:
        joined = components(links).withColumnRenamed("id", "first_id")
    return (
        counts.select("doc_id", "n_shingles")
        .join(firsts, "doc_id", "left")
        .join(joined, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
