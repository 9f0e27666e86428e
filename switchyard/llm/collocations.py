"""Phrases whose words occur together more often than apart.

Each task builds an index over the word numbers of its texts, in the manner of an
FM-index: positions sorted by the words that follow, and beside each position the
word before it. Phrases are intervals of that order. An interval is extended
to the right by splitting it at the next word, and to the left by the
preceding words that occur in it, which gives every phrase of up to three words
with its count. Spark adds up the counts of all tasks.

A phrase can only be frequent if its parts are. So words are counted first, then
pairs of frequent words, then triples of frequent pairs. Which parts are frequent
reaches the tasks as a table of bits of fixed size, in which some rare ones
pass too; they cost work, but the sums decide.

Words are told apart by 64-bit hashes. Among a hundred million words, two share
one with a chance of about 3 in 10,000.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from switchyard.llm.tables import saved
from switchyard.llm.words import BASE, distinct, hash_spans, lower_case, mix, span_strings, text_blocks

BLOCK = 8_000_000  # bytes of text that one index covers
FILTER_BITS = 27  # the table of frequent parts has 2 to this many bits, 16 MB

_PIECE_END = np.zeros(256, bool)
_PIECE_END[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_GAP = _PIECE_END.copy()
_GAP[[0x20, 0x09]] = True


class WordIndex:
    """Positions of a text's words in the order of the two words that start there.

    ``words`` numbers the words from 1 and has a 0 wherever a phrase must not go on.
    """

    def __init__(self, words: np.ndarray):
        words = np.concatenate([[0], words, [0]])
        at = np.flatnonzero(words)
        key = (words[at] << 32) | words[at + 1]
        order = np.argsort(key)
        self.key = key[order]
        self.before = words[at[order] - 1]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and second word of each pair, and its count: words extended to the right."""
        start = self._starts(self.key)
        n = np.diff(np.append(start, len(self.key)))
        key = self.key[start]
        whole = (key & 0xFFFFFFFF) > 0
        return key[whole] >> 32, key[whole] & 0xFFFFFFFF, n[whole]

    def triples(self, joined: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
        """The three words of each triple, and its count: pairs extended to the left.

        ``joined`` says of two words whether their pair may be part of a triple.
        """
        start = self._starts(self.key)
        first, second = self.key[start] >> 32, self.key[start] & 0xFFFFFFFF
        good = (second > 0) & joined(first, second)
        interval = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(self.key))))
        use = good[interval] & (self.before > 0)
        found = np.sort((interval[use] << 32) | self.before[use])
        place = self._starts(found)
        n = np.diff(np.append(place, len(found)))
        interval, before = found[place] >> 32, found[place] & 0xFFFFFFFF
        good = joined(before, first[interval])
        interval = interval[good]
        return before[good], first[interval], second[interval], n[good]

    @staticmethod
    def _starts(values: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(BASE) + b)


def _passes(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = key & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(keys: DataFrame, pair: bool):
    """The frequent words or pairs as a table of bits, sent to all tasks."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.array(c, np.int64).view(np.uint64) for c in batch.columns]
            place = (_pair_key(*columns) if pair else columns[0]) & np.uint64((1 << FILTER_BITS) - 1)
            yield pa.record_batch([pa.array((place >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (place & np.uint64(63))).view(np.int64))], ["at", "bits"])

    found = keys.mapInArrow(places, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[np.array(found.column("at"))] = np.array(found.column("bits"), np.int64).view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each block of texts: its bytes, its words' places, their hashes by language, and where pieces end."""
    for batch in batches:
        lang, names = pd.factorize(batch.column("lang").to_pandas())
        salt = hash_spans(*_joined([str(n) for n in names]))
        for i, j, texts in text_blocks(batch.column("text"), BLOCK):
            data = lower_case(texts.data)
            start, end, text = texts.spans(_GAP[data])
            hashes = _pair_key(salt[lang[i:j]][text], hash_spans(data, start, end))
            # A phrase ends with its piece and with its text.
            piece = np.concatenate([[0], np.cumsum(_PIECE_END[data])])[start]
            last = np.ones(len(start), bool)
            last[:-1] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
            yield data, start, end, np.array(names, object)[lang[i:j]], text, hashes, last


def _joined(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [s.encode() for s in strings]
    stop = np.cumsum([len(r) for r in raw])
    return np.frombuffer(b"".join(raw), np.uint8), stop - [len(r) for r in raw], stop


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data, start, end, lang, text, hashes, _ in _indexed(batches):
        values, first, which = distinct(hashes)
        columns = [pa.array(values.view(np.int64)), pa.array(lang[text[first]], pa.string()), span_strings(data, start[first], end[first])]
        yield pa.record_batch([*columns, pa.array(np.bincount(which, minlength=len(values)))], ["w", "lang", "word", "n"])


def _index(hashes: np.ndarray, last: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, WordIndex]:
    """The hash of each word number, and the index over the marked words."""
    which = np.zeros(len(hashes), np.int64)
    values, _, which[use] = distinct(hashes[use])
    which[use] += 1
    # A 0 after each piece keeps phrases inside it.
    place = np.arange(len(hashes)) + np.concatenate([[0], np.cumsum(last)[:-1]]) if len(hashes) else which
    words = np.zeros(len(hashes) + int(last.sum()), np.int64)
    words[place] = which
    return np.concatenate([[np.uint64(0)], values]), WordIndex(words)


def _count_pairs(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, hashes, last in _indexed(batches):
            values, index = _index(hashes, last, _passes(frequent.value, hashes))
            a, b, n = index.pairs()
            yield pa.record_batch([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64)), pa.array(n)], ["a", "b", "n"])

    return run


def _count_triples(frequent, frequent_pairs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, hashes, last in _indexed(batches):
            values, index = _index(hashes, last, _passes(frequent.value, hashes))
            *words, n = index.triples(lambda a, b: _passes(frequent_pairs.value, _pair_key(values[a], values[b])))
            yield pa.record_batch([*(pa.array(values[w].view(np.int64)) for w in words), pa.array(n)], ["a", "b", "c", "n"])

    return run


def _summed(counts: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Counts per key of at least ``least``; the tasks' rows are summed where they arrive, as few share a key."""
    return counts.repartition(*keys).groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _score(whole: str, left: str, right: str) -> Column:
    """``floor(10^6 whole^2 / (left right))``, exact."""
    a, l, r = (f"cast({c} as decimal(15, 0))" for c in (whole, left, right))
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({a} * {a})) div ({l} * {r})")


def phrases(docs: DataFrame, least: int = 10, most: int = 2000, share: int = 50) -> DataFrame:
    """The ``most`` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Phrases have two or three words, within a piece of text between punctuation or
    line ends, A to Z in lower case. ``a`` counts one that occurs at least ``least``
    times. Cut into two parts with counts ``l`` and ``r``, it scores
    ``floor(10^6 a^2 / (l r))``; the worst cut counts, the first of equal ones. ``n``
    counts all words of the language. A pair is left out if some triple with it makes up
    ``share`` percent of its occurrences. Ties go to the more frequent phrase, then by text.

    A null text is empty, a null language ``und``; repeated rows count each time.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = texts.mapInArrow(_count_words, "w long, lang string, word string, n long").repartition("w")
    words = saved(words.groupBy("w").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least)

    frequent = _filter(words.select("w"), pair=False)
    pairs = saved(_summed(texts.mapInArrow(_count_pairs(frequent), "a long, b long, n long"), ["a", "b"], least), "pairs")
    frequent_pairs = _filter(pairs.select("a", "b"), pair=True)
    counted = texts.mapInArrow(_count_triples(frequent, frequent_pairs), "a long, b long, c long, n long")
    triples = saved(_summed(counted, ["a", "b", "c"], least), "triples")

    longer = triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    pairs_alone = pairs.join(longer, ["a", "b"], "left").where(F.expr(f"longer is null or 100 * longer < {share} * n"))

    def named(df: DataFrame, key: str) -> DataFrame:
        columns = (F.col("w").alias(key), F.col("word").alias(f"word_{key}"), F.col("n").alias(f"n_{key}"))
        return df.join(words.select(*columns, *(["lang"] if key == "a" else [])), key)

    two = named(named(pairs_alone, "a"), "b").select(
        "lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"), F.col("n_a").alias("l"), F.col("n_b").alias("r"),
        _score("n", "n_a", "n_b").alias("score"),
    )
    three = triples.join(pairs.withColumnRenamed("n", "n_ab"), ["a", "b"]).join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
    three = named(named(named(three, "a"), "b"), "c").withColumns({"one": _score("n", "n_a", "n_bc"), "two": _score("n", "n_ab", "n_c")})
    first = F.col("one") <= F.col("two")
    three = three.select(
        "lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"),
        F.when(first, F.col("n_a")).otherwise(F.col("n_ab")).alias("l"), F.when(first, F.col("n_bc")).otherwise(F.col("n_c")).alias("r"),
        F.least("one", "two").alias("score"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = two.union(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
