"""Quality classifier by Bradley-Terry ranking.

Every text gets a score that is linear in a few measures of the whole text. The
weights are learned from preference pairs, a good text against a poor one, by
logistic loss on the difference of their measures. A quantile of the scores of
the labelled texts, at the share of poor ones among them, is the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, functions as F

from switchyard.llm.perplexity import CAPITALS, LETTERS, NOISE, text_counts
from switchyard.llm.tables import saved
from switchyard.llm.words import hash_spans, text_blocks

MEASURES = ["noise", "any_noise", "capitals", "many_capitals", "repeats", "many_repeats", "dup_lines", "word_length", "size", "short", "ends"]
THRESHOLD = 0.3  # the score at the learned threshold
PAIRS = 2  # for each labelled text of the more frequent kind


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, texts in text_blocks(batch.column("text")):
            start, end, text = texts.words()
            c = text_counts(texts, start, end, text, hash_spans(texts.data, start, end))
            words = np.maximum(c["n_words"], 1)
            noise = texts.sums(NOISE[texts.data]) / words
            capitals = texts.sums(CAPITALS[texts.data]) / np.maximum(texts.sums(LETTERS[texts.data]), 1)
            repeats = c["n_repeat_words"] / words
            length = c["word_chars"] / words
            ends = texts.sums(texts.data == ord(".")) / words
            values = [
                np.sqrt(noise), noise > 0.05, capitals, capitals > 0.12, repeats, repeats > 0.3, c["n_dup_lines"] / words,
                np.abs(length - 5.5), np.log1p(c["n_words"]), c["n_words"] < 20, np.minimum(ends, 0.2),
            ]
            columns = [pa.array(np.asarray(v, float)) for v in values]
            yield pa.record_batch([batch.column("doc_id").slice(i, j - i), *columns], ["doc_id", *MEASURES])


def learn(known: DataFrame, n_good: int, n_poor: int, penalty: float = 1e-3) -> list[float]:
    """Bradley-Terry weights of the columns ``MEASURES``, from pairs that every row of ``known`` takes part in.

    Each row of the more frequent kind meets ``PAIRS`` of the other kind, dealt out in turn.
    """
    slices = max(64, (n_good + n_poor) // 100_000)
    known = known.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    counts = known.groupBy("good", "slice").count()
    counts = counts.withColumn("before", F.sum("count").over(Window.partitionBy("good").orderBy("slice")) - F.col("count")).drop("count")
    within = F.row_number().over(Window.partitionBy("good", "slice").orderBy("doc_id", *MEASURES)) - 1
    known = known.join(F.broadcast(counts), ["good", "slice"]).withColumn("number", F.col("before") + within)
    many_good = n_good >= n_poor
    many = known.where(F.col("good") == many_good).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(PAIRS - 1))))
    many = many.withColumn("other", F.pmod(F.col("number") * PAIRS + F.col("turn"), F.lit(min(n_good, n_poor))))
    few = known.where(F.col("good") != many_good).select(F.col("number").alias("other"), *(F.col(m).alias(f"other_{m}") for m in MEASURES))
    # A pair may be read either way round; every second one is, since a classifier needs both answers.
    won = F.col("turn") % 2 == 0
    sign = F.when(won == F.lit(many_good), 1.0).otherwise(-1.0)
    pairs = many.join(few, "other").select(won.cast("double").alias("label"), *((sign * (F.col(m) - F.col(f"other_{m}"))).alias(m) for m in MEASURES))
    pairs = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(saved(pairs, "preference-pairs"))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=penalty, tol=1e-9).fit(pairs.select("label", "features"))
    return [round(float(w), 6) for w in model.coefficients]


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, null unknown); all
    labelled documents are used for learning. ``score`` is from 0 to 1 and
    ``predicted`` is 1 from 0.3 on, where the threshold lies. A null text is scored
    as an empty one. Without labels of both kinds all documents score the same.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    measured = saved(texts.mapInArrow(_measures, "doc_id long, " + ", ".join(f"{m} double" for m in MEASURES)).dropDuplicates(["doc_id"]), "measures")
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good")).distinct()
    known = saved(measured.join(known, "doc_id"), "labelled-measures")
    spread = [f(m) for m in MEASURES for f in (F.avg, F.stddev_pop)]
    n_good, n, *spread = known.agg(F.count_if("good"), F.count("*"), *spread).first()
    weights, limit = [0.0] * len(MEASURES), 0.0
    if 0 < n_good < n:
        # Rounded, so that the order in which tasks end does not show in the weights.
        mean, scale = [round(v, 9) for v in spread[::2]], [round(v, 9) + 1e-3 for v in spread[1::2]]
        scaled = known.select("doc_id", "good", *(((F.col(m) - a) / b).alias(m) for m, a, b in zip(MEASURES, mean, scale)))
        weights = [w / b for w, b in zip(learn(scaled, n_good, n - n_good), scale)]
        limit = _between(known.select(_total(weights).alias("total")), n - n_good, n)
    total = _total(weights) - limit + math.log(THRESHOLD / (1 - THRESHOLD))
    score = 1 / (1 + F.exp(-total))
    return measured.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _total(weights: list[float]) -> Column:
    return sum((F.col(m) * w for m, w in zip(MEASURES, weights)), F.lit(0.0))


def _between(totals: DataFrame, lower: int, n: int) -> float:
    """A value with ``lower`` of all ``n`` totals up to it and the others above, to one row in 100,000."""
    below = totals.agg(F.percentile_approx("total", (lower - 0.5) / n, 100_000)).first()[0]
    above = totals.where(F.col("total") > below).agg(F.min("total")).first()[0]
    return below if above is None else below + (1 - lower / n) * (above - below)
