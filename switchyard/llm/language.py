"""Language identification by character language models.

An interpolated Kneser-Ney model is counted for each language of the training
rows. A text gets the language whose model needs the least information per
character, and is accepted if it fits that model about as well as the language's
own training texts do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from switchyard.llm import kneser_ney as kn
from switchyard.llm.tables import saved
from switchyard.llm.words import hash_spans, text_blocks

UNDETERMINED = "und"
SHARPNESS = 8.0  # turns a difference in nats per character into a probability


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = np.array(batch.column("lang").to_pylist(), object)
        for i, j, texts in text_blocks(batch.column("text"), kn.BLOCK):
            yield from kn.gram_rows(texts, *texts.words(), language[i:j])


def _sums(frequent, languages: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            for i, j, texts in text_blocks(batch.column("text"), kn.BLOCK):
                start, end, text = texts.words()
                sums = kn.Sums(j - i, languages)
                if len(start):
                    sums.add(kn.vocabulary(texts, start, end, hash_spans(texts.data, start, end)), text, frequent.value.get(""))
                yield pa.record_batch(
                    [*(c.slice(i, j - i) for c in (batch.column("doc_id"), batch.column("teaches"), letters)), *sums.columns()],
                    ["doc_id", "teaches", "letters", "n_chars", "logp", "rare"],
                )

    return run


def _predict(texts: DataFrame, models: kn.Models) -> DataFrame:
    """(doc_id, teaches, lang_pred, score, cross_entropy) of each text."""
    names = models.languages()
    known = F.col("letters") & F.lit(bool(names))
    names = names or [UNDETERMINED]
    frequent = texts.sparkSession.sparkContext.broadcast(models.frequent(names))
    sums = texts.mapInArrow(_sums(frequent, len(names)), f"doc_id long, teaches boolean, letters boolean, {kn.SUMS}")
    found = models.complete(sums, names).withColumn("entropy", F.transform("logp", lambda s: -s / F.greatest("n_chars", F.lit(1))))
    found = found.withColumn("cross_entropy", F.array_min("entropy"))
    best = F.element_at(F.array(*map(F.lit, names)), F.array_position("entropy", F.col("cross_entropy")).cast("int"))
    odds = F.aggregate("entropy", F.lit(0.0), lambda s, e: s + F.exp(-SHARPNESS * (e - F.col("cross_entropy"))))
    return found.select(
        "doc_id",
        "teaches",
        F.when(known, best).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, 1 / odds).otherwise(0.0).alias("score"),
        "cross_entropy",
    )


def identify_languages(docs: DataFrame, training: DataFrame, accepted: float = 0.999) -> DataFrame:
    """One row (doc_id, lang_pred, score, accepted) per document.

    ``training`` has ``doc_id``, ``text`` and ``lang``; rows with a null in the
    last two teach nothing. ``score`` is the probability, from 0 to 1, of the
    chosen language against the others. A text that is null or without letters
    is ``und`` with score 0. All training rows show how well texts usually fit:
    ``accepted`` is true up to the cross-entropy that this share of a language's
    texts stay below, plus a tenth.
    """
    training = training.where("text is not null and lang is not null").select(F.col("doc_id").cast("long"), "text", "lang")
    models = kn.Models(training.mapInArrow(_grams, kn.GRAMS), modified=False)
    usual = training.select("doc_id", "text", F.lit(True).alias("teaches"))
    asked = docs.select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("teaches"))
    found = saved(_predict(asked.union(usual), models), "languages")
    limits = found.where("teaches").groupBy("lang_pred").agg((F.percentile_approx("cross_entropy", accepted) * 1.1).alias("limit"))
    fits = F.coalesce((F.col("cross_entropy") <= F.col("limit")) & (F.col("lang_pred") != UNDETERMINED), F.lit(False))
    return found.where("not teaches").join(limits, "lang_pred", "left").select("doc_id", "lang_pred", "score", fits.alias("accepted"))
