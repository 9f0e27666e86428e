"""Phrases against a brute-force count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from switchyard.llm import collocations as C

LOWER = {c: c + 32 for c in range(65, 91)}


def best_phrases(docs, least=10, most=2000, share=50):
    found = defaultdict(Counter)
    total = Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = set()
    for lang, count in found.items():
        longer = Counter()
        for words, a in count.items():
            if len(words) == 3 and a >= least:
                for part in words[:2], words[1:]:
                    longer[part] = max(longer[part], a)
        ranked = []
        for words, a in count.items():
            if len(words) > 1 and a >= least and (len(words) == 3 or not longer[words] or 100 * longer[words] < share * a):
                score, k = min((10**6 * a * a // (count[words[:k]] * count[words[k:]]), k) for k in range(1, len(words)))
                ranked.append((-score, -a, " ".join(words).encode(), count[words[:k]], count[words[k:]]))
        for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most]):
            rows.add((lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score))
    return rows


def test_equals_brute_force(spark):
    rng = random.Random(7)
    words = ["new", "York", "york", "city", "a", "a", "a", "en", "de", "naïve", "co-op", "\v", "x,", "end.", "z" * 200]
    docs = [(rng.choice([" ", "  ", "\t"]).join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "en", "de", None])) for _ in range(150)]
    docs += [("new york city", "en")] * 30 + [(None, "en"), ("", "fr"), ("a a a a a a a a a a a a a a", "it")]
    table = spark.createDataFrame(docs, "text string, lang string").withColumns({"w": F.lit(1), "n": F.lit(2), "a": F.lit(3), "word": F.lit(4)})
    got = [tuple(r) for r in C.phrases(table).collect()]
    assert len(got) > 50 and len(got) == len(set(got))
    assert set(got) == best_phrases(docs)
    assert {tuple(r) for r in C.phrases(table, least=4, most=5, share=90).collect()} == best_phrases(docs, 4, 5, 90)


def test_index_extends_words_both_ways():
    words = np.array([3, 1, 2, 0, 1, 2, 1, 2, 0])
    index = C.WordIndex(words)
    assert set(zip(*map(np.ndarray.tolist, index.pairs()))) == {(3, 1, 1), (1, 2, 3), (2, 1, 1)}
    every = index.triples(lambda a, b: np.ones(len(a), bool))
    assert set(zip(*map(np.ndarray.tolist, every))) == {(3, 1, 2, 1), (1, 2, 1, 1), (2, 1, 2, 1)}


def test_empty_table(spark):
    assert C.phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
