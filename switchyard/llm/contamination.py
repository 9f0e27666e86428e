"""Benchmark decontamination: finds test items that occur in training texts.

The test items form a BM25 inverted index whose terms are pairs of neighbouring
words, since single words are too common to tell passages apart. Every text is read in overlapping
passages, each a query that retrieves all items scoring above a share of what
the item scores against itself. Posting lists carry the largest weight of each
block, so block-max WAND skips items that cannot reach the threshold; passages
whose words cannot reach it for any item are dropped before that. A retrieved
item counts only if both its question and its answer overlap with the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from switchyard.llm.tables import saved
from switchyard.llm.words import Texts, hash_spans, shingles, text_blocks

K1, B = 1.2, 0.75
BLOCK = 16  # postings that share one largest weight
PART_BYTES = 16 << 20  # of the benchmark, in the indexes sent to all executors at once

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every two words in a row, without ASCII case and punctuation, and the text of each pair."""
    texts.data = _PLAIN[texts.data]
    start, end, text = texts.words()
    pair, first = shingles(hash_spans(texts.data, start, end), text, 2)
    return pair, text[first]


def question_length(text: str) -> int:
    """The number of characters before the answer, which is the last line or else the last sentence."""
    end = len(text.rstrip())
    for mark in ("\n", ". ", "? ", "! "):
        at = text.rfind(mark, 0, end)
        if at > 0 and text[:at].strip():
            return at + len(mark)
    return 0


class ItemIndex:
    """Posting lists of items of about one length; weights are scaled so that an item is retrieved at a sum of 1.

    ``passage`` is that length in word pairs: no item is longer. ``idf`` and
    ``mean`` (the mean item length) come from the whole benchmark.
    """

    def __init__(self, ids: np.ndarray, pairs: list[np.ndarray], questions: np.ndarray, passage: int, idf: pd.Series, mean: float, share: float):
        self.ids, self.passage = ids, passage
        self.parts = [(p[:q], p[q:]) for p, q in zip(pairs, questions)]
        length = np.array([len(p) for p in pairs])
        self.terms, term = np.unique(np.concatenate(pairs), return_inverse=True)
        both, tf = np.unique(term * len(ids) + np.repeat(np.arange(len(ids)), length), return_counts=True)
        term, item = both // len(ids), both % len(ids)
        weight = idf[self.terms.view(np.int64)].to_numpy()[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / mean))
        weight /= share * np.bincount(item, weight, len(ids))[item]
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.item, self.weight = item, weight
        self.most = np.maximum.reduceat(weight, self.first[:-1])
        self.block_most = [np.maximum.reduceat(weight[a:b], np.arange(0, b - a, BLOCK)) for a, b in zip(self.first, self.first[1:])]

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that reach the threshold for a query of distinct ``terms``, with their scores."""
        found = []
        # A cursor: [item it stands at, place in its list, term].
        cursors = [[int(self.item[self.first[t]]), int(self.first[t]), int(t)] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for c in cursors:
                bound += self.most[c[2]]
                if bound >= 1 - 1e-9:
                    pivot = c[0]
                    break
            if pivot is None:
                return found
            ahead = [c for c in cursors if c[0] <= pivot]
            for c in ahead:
                if c[0] < pivot:
                    end = self.first[c[2] + 1]
                    c[1] += int(np.searchsorted(self.item[c[1] : end], pivot))
                    c[0] = int(self.item[c[1]]) if c[1] < end else -1
            here = [c for c in ahead if c[0] == pivot]
            if sum(self.block_most[c[2]][(c[1] - self.first[c[2]]) // BLOCK] for c in here) >= 1 - 1e-9:
                score = sum(self.weight[c[1]] for c in here)
                if score >= 1 - 1e-9:
                    found.append((pivot, float(score)))
            for c in here:
                c[1] += 1
                c[0] = int(self.item[c[1]]) if c[1] < self.first[c[2] + 1] else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found


def read_items(items: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The word pairs of each item, and how many of them belong to its question."""

    def pairs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [(h, o + i) for i, _, block in text_blocks(pa.array(texts, pa.string())) for h, o in [_terms(block)]]
        found.append((np.zeros(0, np.uint64), np.zeros(0, int)))
        return np.concatenate([h for h, _ in found]), np.concatenate([o for _, o in found])

    hashes, owner = pairs(items)
    questions = np.bincount(pairs([t[: question_length(t)] for t in items])[1], minlength=len(items))
    return np.split(hashes, np.searchsorted(owner, np.arange(1, len(items)))), questions


def build_indexes(ids: list[int], items: list[str], idf: pd.Series, mean: float, share: float) -> list[ItemIndex]:
    """An index for each length class: up to 8 word pairs, 16, 32 and so on, so that no item widens another's passages."""
    if not items:
        return []
    pairs, questions = read_items(items)
    length = np.array([len(p) for p in pairs])
    size = 2 ** np.ceil(np.log2(np.maximum(length, 8))).astype(int)
    found = []
    for s in np.unique(size[length > 0]):
        chosen = np.flatnonzero((size == s) & (length > 0))
        found.append(ItemIndex(np.array(ids, np.int64)[chosen], [pairs[i] for i in chosen], questions[chosen], int(s), idf, mean, share))
    return found


def _search(indexes, overlap: float):
    def matches(ix: ItemIndex, hashes: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        if not len(hashes):
            return
        at = np.minimum(np.searchsorted(ix.terms, hashes), len(ix.terms) - 1)
        hit = np.flatnonzero(ix.terms[at] == hashes)
        # Passages begin every ``passage`` words and are twice as long, so that one holds any item whole.
        begin = np.searchsorted(text, text[hit])
        passage = (hit - begin) // ix.passage
        rank = begin // ix.passage + text[hit] + passage  # rises with the text and the passage
        both = np.concatenate([rank, np.maximum(rank - 1, 0)[passage > 0]]).astype(np.int64)
        term = np.concatenate([at[hit], at[hit][passage > 0]])
        both = np.unique(both * len(ix.terms) + term)
        rank_of, term = both // len(ix.terms), both % len(ix.terms)
        bound = np.bincount(rank_of, ix.most[term])
        place = dict(zip(rank.tolist(), zip(text[hit].tolist(), (begin + passage * ix.passage).tolist())))
        for r in np.flatnonzero(bound >= 1 - 1e-9):
            a, b = np.searchsorted(rank_of, [r, r + 1])
            row, start = place.get(int(r)) or (place[int(r) + 1][0], place[int(r) + 1][1] - ix.passage)
            found = ix.retrieve(term[a:b])
            if found:
                seen = hashes[start : start + 2 * ix.passage][text[start : start + 2 * ix.passage] == row]
                for item, score in found:
                    question, answer = (float(np.isin(p, seen).mean()) if len(p) else 1.0 for p in ix.parts[item])
                    if question >= overlap and answer >= overlap:
                        yield row, int(ix.ids[item]), score, question, answer

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, texts in text_blocks(batch.column("text")):
                terms = _terms(texts)
                rows = [row for ix in indexes.value for row in matches(ix, *terms)]
                if rows:
                    row, *rest = map(list, zip(*rows))
                    ids = batch.column("doc_id").take(pa.array(np.array(row) + i))
                    yield pa.record_batch([ids, *map(pa.array, rest)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct word pairs with their number of occurrences."""
    for batch in batches:
        for part, pairs in zip(batch.column("part").to_pylist(), read_items(batch.column("text").to_pylist())[0]):
            term, n = np.unique(pairs, return_counts=True)
            yield pa.record_batch([pa.array(np.full(len(term), part, np.int32)), pa.array(term.view(np.int64)), pa.array(n)], ["part", "term", "n"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, overlap: float = 0.6) -> DataFrame:
    """Test items found in texts: (doc_id, item_id, score, question_overlap, answer_overlap), one row for each pair.

    ``benchmark`` has ``item_id`` and ``text``. An item is retrieved when a
    passage reaches ``share`` of the item's BM25 score against itself, and
    reported when at least ``overlap`` of the word pairs of both its question
    and its answer stand in the passage. ASCII case and punctuation don't count.
    A passage is two to four times as long as the item, whatever other items there are.
    Texts and items that are null or have fewer than two words match nothing; a repeated
    document or item gives no further rows. The benchmark is searched in parts of about
    ``PART_BYTES``, one after the other, each over all texts; term statistics
    cover the whole benchmark, so the number of parts changes no result.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    parts = -(-(items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) // PART_BYTES) or 1
    items = saved(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("int")), "benchmark")
    terms = items.select("part", "text").mapInArrow(_item_terms, "part int, term long, n long")
    terms = saved(terms.groupBy("term").agg(F.count("*").alias("df"), F.sum("n").alias("n"), F.collect_set("part").alias("parts")), "benchmark-terms")
    count, length = items.count(), terms.agg(F.sum("n")).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for k in range(parts):
        rows = items.where(F.col("part") == k).collect()
        df = terms.where(F.array_contains("parts", k)).select("term", "df").toPandas().set_index("term")["df"]
        idf = np.log1p((count - df + 0.5) / (df + 0.5))
        indexes = spark.sparkContext.broadcast(build_indexes([r.item_id for r in rows], [r.text for r in rows], idf, length / max(1, count), share))
        rows = texts.mapInArrow(_search(indexes, overlap), "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        if parts > 1:
            rows = saved(rows, "benchmark-matches")
            indexes.unpersist()
        found.append(rows)
    best = reduce(DataFrame.union, found).groupBy("doc_id", "item_id")
    return best.agg(*(F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")))
