"""Character language models with Kneser-Ney smoothing, one per language.

Spark counts the character n-grams of all training text, and keeps every one of
them in tables from which it also takes discounts and probabilities. A model
reads words on their own: the context of a character is what precedes it in its
word, at most four characters. So each distinct word of a batch is scored once.

The n-grams that make up most of the text are sent to all tasks with their log
probabilities, as sorted arrays. A text lists what it has of others, and joins
add these from the tables. Which n-grams are sent changes the work, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from switchyard.llm.tables import saved
from switchyard.llm.words import Texts, distinct, hash_spans

ORDER = 5
BITS = 12  # of a character's hash; five of them fit one 64-bit number
SENT = 2_000_000  # most log probabilities sent to all tasks
BLOCK = 1_000_000  # bytes of text whose distinct words are scored together


@dataclass
class Vocabulary:
    """The distinct words of some texts and the distinct n-grams of their characters."""

    grams: np.ndarray
    gram: np.ndarray  # of each character of the words
    word: np.ndarray  # of each character
    token: np.ndarray  # of each word in the texts
    size: int


def vocabulary(texts: Texts, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> Vocabulary:
    _, first, token = distinct(hashes)
    begin, length = start[first], end[first] - start[first]
    # The words' bytes with a space after each, as one string of code points.
    stop = np.cumsum(length + 1)
    at = np.arange(stop[-1] if len(stop) else 0) + np.repeat(begin - (stop - length - 1), length + 1)
    raw = texts.data[np.minimum(at, len(texts.data) - 1)]
    raw[stop - 1] = 0x20
    code = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = code == 0x20
    word = np.cumsum(space) - space
    code = np.where(space, np.uint64(1), np.uint64(2) + code % np.uint64((1 << BITS) - 2))
    place = np.arange(len(code))
    opening = np.concatenate([[0], np.flatnonzero(space)[:-1] + 1]) if len(code) else place
    place = place - opening[word]
    grams = code.copy()
    for back in range(1, ORDER):
        # One step before a word's first character stands its border, and nothing further back.
        earlier = np.concatenate([np.ones(back, np.uint64), code[:-back]])[: len(code)]
        earlier = np.where(place >= back, earlier, (place == back - 1).astype(np.uint64))
        grams |= earlier << np.uint64(BITS * back)
    grams, _, gram = distinct(grams)
    return Vocabulary(grams, gram, word, token, len(first))


GRAMS = "language string, gram long, n long, seen long"


def gram_rows(texts: Texts, start: np.ndarray, end: np.ndarray, text: np.ndarray, language: np.ndarray, teaches: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams in the given words, as ``GRAMS``; ``language`` names each text's language.

    ``seen`` counts them in all words, and ``n`` in those marked by ``teaches``.
    """
    hashes = hash_spans(texts.data, start, end)
    for name in sorted(set(language)):
        use = (language == name)[text]
        if not use.any():
            continue
        v = vocabulary(texts, start[use], end[use], hashes[use])
        seen = n = np.bincount(v.gram, np.bincount(v.token, minlength=v.size)[v.word]).astype(np.int64)
        if teaches is not None:
            n = np.bincount(v.gram, np.bincount(v.token[teaches[use]], minlength=v.size)[v.word]).astype(np.int64)
        yield pa.record_batch([pa.array([name] * len(n)), pa.array(v.grams.view(np.int64)), pa.array(n), pa.array(seen)], ["language", "gram", "n", "seen"])


def _last(k: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1))


def _discount(modified: bool) -> Column:
    """What is taken from a count ``n``, given how many n-grams of its length occur 1 to 4 times."""
    n1, n2, n3, n4 = (F.greatest(F.col(f"n{i}"), F.lit(1)) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    if not modified:
        return y

    def within(x: Column, most: float) -> Column:
        return F.least(F.greatest(x, F.lit(0.1)), F.lit(most))

    one, two, more = within(1 - 2 * y * n2 / n1, 0.95), within(2 - 3 * y * n3 / n2, 1.9), within(3 - 4 * y * n4 / n3, 2.9)
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


class Models:
    """The n-grams of all languages and lengths, as tables, from counted rows ``GRAMS``."""

    def __init__(self, rows: DataFrame, modified: bool = True):
        self.counts = saved(rows.groupBy("language", "gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "grams")
        longest = self.counts.where("n > 0").select(F.lit(ORDER).alias("k"), "language", "gram", "n")
        # A shorter n-gram counts in how many different contexts it occurs.
        ends = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), _last(k).alias("gram")) for k in range(2, ORDER + 1)))).alias("end")
        ends = longest.select("language", ends).select("language", "end.*").distinct()
        shorter = F.expr(f"gram & (shiftleft(1L, {BITS} * (k - 1)) - 1)").alias("gram")
        shorter = ends.select((F.col("k") - 1).alias("k"), "language", shorter).groupBy("k", "language", "gram").agg(F.count("*").alias("n"))
        grams = saved(longest.union(shorter), "grams")
        few = grams.groupBy("k", "language").agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)))
        grams = grams.join(F.broadcast(few), ["k", "language"]).withColumn("taken", F.least(_discount(modified), F.col("n")))
        self.grams = saved(grams.select("k", "language", "gram", "n", "taken"), "grams")
        total, taken = F.sum("n"), F.greatest(F.sum("taken"), F.lit(1e-9))
        contexts = self.grams.groupBy("k", "language", F.shiftright("gram", BITS).alias("context"))
        self.contexts = saved(contexts.agg(total.alias("total"), (taken / total).alias("left")), "grams")

    def languages(self) -> list[str]:
        return sorted(r[0] for r in self.contexts.where("k = 1").select("language").distinct().collect())

    def log_probability(self, asked: DataFrame) -> DataFrame:
        """(language, gram, logp) for distinct rows (language, gram): of the last character, given those before it."""
        # Each n-gram and its endings are looked up once, all lengths together.
        ends = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), _last(k).alias("gram")) for k in range(1, ORDER + 1)))).alias("end")
        rows = asked.select("language", ends).select("end.k", "language", "end.gram").distinct()
        rows = rows.join(self.grams, ["k", "language", "gram"], "left").withColumn("context", F.shiftright("gram", BITS))
        rows = rows.join(self.contexts, ["k", "language", "context"], "left")
        own = F.coalesce(F.col("n") - F.col("taken"), F.lit(0.0)) / F.col("total")
        rows = saved(rows.select("k", "language", "gram", own.alias("own"), "left"), "grams")
        found = None
        for k in range(1, ORDER + 1):
            longer = rows.where(F.col("k") == k).drop("k")
            if found is None:
                longer = longer.withColumn("p", F.lit(1.0 / (1 << BITS)))
            else:
                longer = longer.withColumn("end", _last(k - 1)).join(found.withColumnRenamed("gram", "end"), ["language", "end"])
            found = longer.select("language", "gram", F.coalesce(F.col("own") + F.col("left") * F.col("p"), F.col("p")).alias("p"))
        return found.select("language", "gram", F.log("p").alias("logp"))

    def frequent(self, names: list[str] | None = None) -> dict[str, Frequent]:
        """The n-grams seen most, by language; or, for ``names``, one set with a column for each of these languages."""
        seen = self.counts if names is None else self.counts.groupBy("gram").agg(F.sum("seen").alias("seen"))
        seen = seen.withColumn("size", F.floor(F.log2("seen") * 8))
        room, least = SENT // len(names or [""]), None
        for size, n in sorted(map(tuple, seen.groupBy("size").count().collect()), reverse=True):
            room -= n
            if room < 0:
                break
            least = size
        seen = seen.where(F.col("size") >= least if least is not None else F.lit(False))
        asked = seen.select("language", "gram") if names is None else seen.select(_each(names), "gram")
        found = self.log_probability(asked).toArrow()
        language = found.column("language").combine_chunks().dictionary_encode()
        gram, logp = found.column("gram").to_numpy().view(np.uint64), found.column("logp").to_numpy()
        del found
        order = np.lexsort((gram, language.indices.to_numpy()))
        ends = np.cumsum(np.bincount(language.indices.to_numpy(), minlength=len(language.dictionary)))[:-1]
        parts = dict(zip(language.dictionary.to_pylist(), np.split(order, ends)))
        if names is None:
            return {name: Frequent(gram[at], logp[at][None]) for name, at in parts.items()}
        return {"": Frequent(gram[parts[names[0]]], np.stack([logp[parts[name]] for name in names]))} if parts else {}

    def complete(self, scored: DataFrame, names: list[str] | None = None) -> DataFrame:
        """``scored`` with the n-grams in ``rare`` added to the sums in ``logp``, and without ``rare``.

        The sums are for each of ``names``, or else for the row's own ``language``.
        """
        scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
        key = ["gram"] if names else ["language", "gram"]
        rare = scored.where("size(rare) > 0").select("row", *key[:-1], F.inline("rare"))
        if rare.isEmpty():
            return scored.drop("rare", "row")
        asked = rare.select(key).distinct()
        logp = self.log_probability(asked.select(_each(names), "gram") if names else asked)
        logp = saved(logp.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("language", "logp"))).alias("found")), "grams")
        sums = F.array(*(F.sum(F.col("n") * F.col("found")[i]["logp"]) for i in range(len(names or [""]))))
        more = rare.join(logp, key).groupBy("row").agg(sums.alias("more"))
        both = F.when(F.col("more").isNull(), F.col("logp")).otherwise(F.zip_with("logp", "more", lambda a, b: a + b))
        return scored.drop("rare").join(more, "row", "left").withColumn("logp", both).drop("more", "row")


def _each(names: list[str]) -> Column:
    return F.explode(F.array(*map(F.lit, names))).alias("language")


@dataclass
class Frequent:
    """Sorted n-grams, and their log probabilities in one or more languages."""

    grams: np.ndarray
    logp: np.ndarray  # a row for each language


SUMS = "n_chars long, logp array<double>, rare array<struct<gram: long, n: long>>"


class Sums:
    """Log probabilities summed over each text of a block, and the n-grams still to be added."""

    def __init__(self, n_texts: int, languages: int = 1):
        self.chars, self.logp = np.zeros(n_texts, np.int64), np.zeros((languages, n_texts))
        self.rare = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]

    def add(self, v: Vocabulary, text: np.ndarray, frequent: Frequent | None) -> None:
        n_texts = len(self.chars)
        self.chars += np.bincount(text, np.bincount(v.word, minlength=v.size)[v.token], n_texts).astype(np.int64)
        known = np.zeros(len(v.grams), bool)
        if frequent is not None and len(frequent.grams):
            at = np.minimum(np.searchsorted(frequent.grams, v.grams), len(frequent.grams) - 1)
            known = frequent.grams[at] == v.grams
            for total, logp in zip(self.logp, frequent.logp):
                word = np.bincount(v.word, np.where(known, logp[at], 0.0)[v.gram], v.size)
                total += np.bincount(text, word[v.token], n_texts)
        left = np.flatnonzero(~known[v.gram])
        if not len(left):
            return
        count = np.bincount(v.word[left], minlength=v.size)
        first, count = (np.cumsum(count) - count)[v.token], count[v.token]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
        both, n = np.unique(np.repeat(text, count) * len(v.grams) + v.gram[left[place]], return_counts=True)
        self.rare.append((both // len(v.grams), v.grams[both % len(v.grams)], n))

    def columns(self) -> list[pa.Array]:
        """As ``SUMS``."""
        text, gram, n = map(np.concatenate, zip(*self.rare))
        order = np.argsort(text, kind="stable")
        pairs = pa.StructArray.from_arrays([pa.array(gram[order].view(np.int64)), pa.array(n[order].astype(np.int64))], ["gram", "n"])
        ends = np.searchsorted(text[order], np.arange(len(self.chars) + 1)).astype(np.int32)
        starts = np.arange(len(self.chars) + 1, dtype=np.int32) * len(self.logp)
        return [pa.array(self.chars), pa.ListArray.from_arrays(starts, self.logp.T.ravel()), pa.ListArray.from_arrays(ends, pairs)]
