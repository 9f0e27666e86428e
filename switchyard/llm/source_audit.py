"""Which terms set a source of documents apart, and how far sources differ.

Each task holds pointers to where every term starts in the bytes of its texts
and sorts the pointers, eight bytes of their terms at a time. Runs of pointers
to equal terms then give how often each source has the term and in how many
documents, without a Python string for any of them. Spark adds up these runs.

Terms are runs of letters (A to Z in lower case, and everything beyond ASCII).
A language keeps the terms that enough of its documents have. With ``count``
occurrences of a term in a group of documents, N of all V kept terms, its
smoothed share in billionths is ``p = 1 + floor(10^9 (count + 1) / (N + V))``,
and two shares p and q differ by ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from switchyard.llm.tables import saved, small_or_shuffled
from switchyard.llm.words import lower_case, span_strings, text_blocks

BLOCK = 12_000_000  # bytes of text whose terms are sorted together
TERMS = 1 << 13  # about how many terms one group compares between all sources
CELLS = 1 << 20  # most shares that a comparison holds at once
UNIT = 1_000_000_000

_GAP = np.ones(256, bool)
_GAP[0x41:0x5B] = _GAP[0x61:0x7B] = _GAP[0x80:] = False


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The first eight bytes of each span as a number that sorts like them; shorter spans end in zeros."""
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    missing = np.uint64(8) * (8 - np.minimum(end - start, 8)).astype(np.uint64)
    return eight[start].astype(np.uint64) >> missing << missing


def sort_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the spans ``data[start:end]`` by their bytes, and where in it each run of equal spans begins.

    Spans are not empty and hold no zero byte. Runs that agree in one slice of eight
    bytes are sorted by the next one, until they end or differ.
    """
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    key = _slices(data, start, end)
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(order), bool)
    new[1:] = key[1:] != key[:-1]
    place, run, depth = np.arange(len(order)), np.cumsum(new) - 1, 8
    while True:
        # Only spans that go on after this slice, in runs of several, can still differ.
        more = (np.bincount(run)[run] > 1) & ((end - start)[order[place]] >= depth) if len(run) else np.zeros(0, bool)
        place, run = place[more], run[more]
        if not len(place):
            return order, np.flatnonzero(new)
        at = order[place]
        key = _slices(data, np.minimum(start[at] + depth, end[at]), end[at])
        by = np.lexsort((key, run))
        order[place], key, run = at[by], key[by], run[by]
        differs = np.ones(len(by), bool)
        differs[1:] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        new[place] |= differs
        run = np.cumsum(differs) - 1
        depth += 8


COUNTS = "lang string, source string, term string, n long, n_docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, as ``COUNTS``, block by block."""
    for batch in batches:
        groups = pd.MultiIndex.from_arrays([batch.column("lang").to_pandas(), batch.column("source").to_pandas()])
        group, names = pd.factorize(groups)
        for i, j, texts in text_blocks(batch.column("text"), BLOCK):
            data = lower_case(texts.data)
            start, end, text = texts.spans(_GAP[data])
            if not len(start):
                continue
            order, first = sort_pointers(data, start, end)
            term = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
            # Texts are numbered by group, so one sort puts a term's groups and their texts together.
            by_group = np.argsort(group[i:j], kind="stable")
            number = np.empty(j - i, np.int64)
            number[by_group] = np.arange(j - i)
            key = np.sort((term << 32) | number[text[order]])
            doc = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            of_doc = group[i:j][by_group][key[doc] & 0xFFFFFFFF]
            of_term = key[doc] >> 32
            row = np.flatnonzero(np.concatenate([[True], (of_term[1:] != of_term[:-1]) | (of_doc[1:] != of_doc[:-1])]))
            n = np.diff(np.append(doc[row], len(key)))
            n_docs = np.diff(np.append(row, len(doc)))
            pointer = order[first[of_term[row]]]
            terms = span_strings(data, start[pointer], end[pointer])
            lang, source = (pa.array(names.get_level_values(k)).cast(pa.string()).take(pa.array(of_doc[row])) for k in (0, 1))
            yield pa.record_batch([lang, source, terms, pa.array(n), pa.array(n_docs)], ["lang", "source", "term", "n", "n_docs"])


def kept_terms(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """(lang, source, term, n, lang_n, first) of each term that ``least_docs`` documents of its language have.

    ``lang_n`` counts the term in the whole language; one row of each term is its ``first``.
    """
    # Counted per block already, so the rows go straight to their term's task.
    counted = docs.mapInArrow(_count_terms, COUNTS).repartition("term", "lang")
    counted = counted.groupBy("term", "lang", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    term = Window.partitionBy("term", "lang")
    counted = counted.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("n_docs").over(term).alias("lang_docs"),
        (F.min("source").over(term) == F.col("source")).alias("first"),
    )
    return counted.where(F.col("lang_docs") >= least_docs).drop("lang_docs")


def _share(n: str, total: str) -> Column:
    """The smoothed share of ``n`` occurrences, in billionths; decimals keep it exact."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * cast({n} + 1 as decimal(20, 0))) div cast({total} + n_terms as decimal(20, 0))")


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """How far each source's shares of some terms are from those of each other source, summed over the terms."""
    base = group[group["term"].isna()].sort_values("source")
    sources, unseen = base["source"].to_numpy(), base["p"].to_numpy()
    seen = group[group["term"].notna()]
    row = np.searchsorted(sources, seen["source"].to_numpy())
    column, terms = pd.factorize(seen["term"])
    share = seen["p"].to_numpy()
    total = np.zeros((len(sources), len(sources)), np.int64)
    width = max(1, CELLS // len(sources))
    for low in range(0, len(terms), width):
        here = (column >= low) & (column < low + width)
        p = np.repeat(unseen[:, None], min(width, len(terms) - low), 1)
        p[row[here], column[here] - low] = share[here]
        for i in range(len(sources)):
            total[i] += ((p[i] - p) ** 2 // p).sum(1)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": group["lang"].iloc[0], "source": sources[one], "item": sources[other], "value": total[one, other]})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every language and source that occur in ``docs``.

    In part ``pair`` the item is another source of the language, and the value the
    sum over all kept terms of how far this source's shares are from the other's. In
    part ``term`` the item is a term that the source uses more than its language
    does, and the value how far; the first ``most_terms`` are given. Ranks start at 1
    per source and part, by falling value, equal ones by item.

    Null ``text``, ``lang`` and ``source`` count as empty. A language that keeps no
    terms has pairs of value 0. Repeated rows are documents of their own.
    """
    texts = docs.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    kept = saved(kept_terms(texts, least_docs), "source-terms")
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum(F.col("first").cast("long")).alias("terms"))
    language = Window.partitionBy("lang")
    sources = texts.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").na.fill(0, ["total", "terms"])
    sources = sources.select("lang", "source", "total", F.sum("total").over(language).alias("lang_total"), F.sum("terms").over(language).alias("n_terms"))
    sources = saved(sources.withColumn("parts", F.ceil(F.greatest("n_terms", F.lit(1)) / TERMS)), "sources")

    priced = kept.join(small_or_shuffled(sources), ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"),
        F.pmod(F.xxhash64("term"), "parts").alias("part"),
    )
    terms = priced.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    # Each part of a language's terms also gets every source's share of a term that it lacks.
    # (Without kept terms nothing is compared, and the total of 1 only avoids a division by 0.)
    lacking = sources.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), _share("0", "greatest(total, 1 - n_terms)").alias("p"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    shares = priced.select("lang", "source", "term", "p", "part").unionByName(lacking)
    pairs = shares.groupBy("lang", "part").applyInPandas(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs, "pair").union(_ranked(terms, "term").where(F.col("rank") <= most_terms))
