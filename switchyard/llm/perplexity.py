"""Quality rules: repetition and length rules, then perplexity bands.

A modified Kneser-Ney model of each language is counted from all lines that
read as prose. Documents whose perplexity lies far above their language's usual
range are noise; those far below it are lists or boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from switchyard.llm import kneser_ney as kn
from switchyard.llm.tables import saved
from switchyard.llm.words import Texts, hash_spans, mix, shingles, text_blocks


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _marks("#*$%&|<>")
NOISE = _marks("#*$%&|<>!{}[]\\^~=_@")
CAPITALS = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = CAPITALS | _marks("abcdefghijklmnopqrstuvwxyz")
UNKNOWN = "unknown"


def _repeats(key: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once."""
    order = np.sort(key)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(key), bool)
    at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    return twice[at] == key


def text_counts(texts: Texts, start: np.ndarray, end: np.ndarray, text: np.ndarray, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines and repeated words."""
    n = len(texts)
    a, b, line_text = texts.spans(texts.data == 10)
    # A line counts if it holds a word.
    first_word = np.searchsorted(start, a)
    filled = (first_word < len(start)) & (np.append(start, len(texts.data) + 1)[first_word] < b)
    lines, line_text = hash_spans(texts.data, a[filled], b[filled]), line_text[filled]
    distinct = np.unique(mix(lines + line_text.astype(np.uint64)), return_index=True)[1]
    windows, at = shingles(hashes, text, 3)
    at = at[_repeats(mix(windows + text[at].astype(np.uint64)))]
    covered = np.zeros(len(start) + 3, bool)
    for k in range(3):
        covered[at + k] = True
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": np.bincount(text, end - start, n).astype(np.int64) - texts.sums((texts.data & 0xC0) == 0x80),
        "n_symbols": texts.sums(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(line_text[distinct], minlength=n),
        "n_repeat_words": np.bincount(text[covered[: len(start)]], minlength=n),
    }


def _prose(texts: Texts, start: np.ndarray) -> np.ndarray:
    """Marks the words on lines with hardly any symbols and mostly small letters."""
    a, b, _ = texts.spans(texts.data == 10)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(a, np.flatnonzero(mask), "right") - 1, minlength=len(a)) / (b - a)

    good = (share(NOISE[texts.data]) < 0.01) & (share(CAPITALS[texts.data]) < 0.25)
    return good[np.searchsorted(a, start, "right") - 1]


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([x or UNKNOWN for x in batch.column("lang").to_pylist()], object)


def _reference_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = _languages(batch)
        for i, j, texts in text_blocks(batch.column("text"), kn.BLOCK):
            start, end, text = texts.words()
            if len(start):
                yield from kn.gram_rows(texts, start, end, text, language[i:j], _prose(texts, start))


SCORED = f"doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, language string, {kn.SUMS}"


def _scores(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, ids = _languages(batch), batch.column("doc_id")
            for i, j, texts in text_blocks(batch.column("text"), kn.BLOCK):
                start, end, text = texts.words()
                hashes = hash_spans(texts.data, start, end)
                counts, sums = text_counts(texts, start, end, text, hashes), kn.Sums(j - i)
                for name in set(language[i:j]):
                    use = (language[i:j] == name)[text]
                    if use.any():
                        sums.add(kn.vocabulary(texts, start[use], end[use], hashes[use]), text[use], frequent.value.get(name))
                yield pa.record_batch(
                    [ids.slice(i, j - i), *map(pa.array, counts.values()), pa.array(language[i:j].tolist(), pa.string()), *sums.columns()],
                    ["doc_id", *counts, "language", "n_chars", "logp", "rare"],
                )

    return run


def quality_rules(docs: DataFrame, band: float = 2.8) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``perplexity`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored, as are
    rows without a ``doc_id``, and rows that repeat one give one row. A
    document fails the base rules with under 50 words, or with over half of them
    in three-word windows that occur again in the text. A null text has no
    words, and a null ``lang`` is a language of its own. ``kept`` documents pass
    these rules, and their perplexity is at most ``band`` times above or below
    the median of the documents in their language that pass.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", "lang")
    models = kn.Models(docs.select("text", "lang").mapInArrow(_reference_grams, kn.GRAMS))
    frequent = docs.sparkSession.sparkContext.broadcast(models.frequent())
    scored = models.complete(docs.mapInArrow(_scores(frequent), SCORED).dropDuplicates(["doc_id"]))
    scored = saved(scored.withColumn("cross_entropy", -F.col("logp")[0] / F.greatest("n_chars", F.lit(1))).drop("logp", "n_chars"), "text-scores")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    usual = F.percentile_approx("cross_entropy", 0.5, 1000).alias("usual")
    bands = scored.where("not base_failed").groupBy("language").agg(usual)
    off = F.abs(F.col("cross_entropy") - F.col("usual"))
    return (
        scored.join(bands, "language", "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(off <= math.log(band), F.lit(True)))
        .withColumn("perplexity", F.exp("cross_entropy"))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "perplexity", "language")
    )
