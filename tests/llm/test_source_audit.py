"""Source divergence against a brute-force count, and the pointer sort against Python's."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from switchyard.llm import source_audit as A

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "text string, lang string, source string"


@given(st.lists(st.binary(min_size=1, max_size=40).map(lambda b: bytes(1 + c % 2 for c in b)), max_size=40))
def test_pointers_sort_like_their_terms(terms):
    end = np.cumsum([len(t) for t in terms]).astype(np.int64)
    data = np.frombuffer(b"".join(terms), np.uint8)
    order, first = A.sort_pointers(data, end - np.array([len(t) for t in terms], np.int64), end)
    assert [terms[i] for i in order] == sorted(terms)
    assert [terms[order[i]] for i in first] == sorted(set(terms))


def divergence(docs, least=3, most=200):
    counts, doc_counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        doc_counts[lang or ""].update(set(terms))
    rows = set()
    for lang in doc_counts:
        kept = [t for t, n in doc_counts[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        groups = {s: shares(c) for (name, s), c in counts.items() if name == lang}
        whole = shares(sum((c for (name, _), c in counts.items() if name == lang), Counter()))
        for source, p in groups.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s.encode()) for s, q in groups.items() if s != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:most]):
                rows |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return rows


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["the", "The", "ofthelongestwordsofall", "ofthelongestwordsofthem", "é", "É", "日本", "a1b", "x" * 300, "x" * 299 + "y", "--", "12"]
    docs = [(" ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", None, "ä"])) for _ in range(60)]
    docs += docs[:5] + [(None, "fr", "a"), ("", "fr", "b"), ("once", "it", "a"), (None, None, "only here")]
    table = spark.createDataFrame(docs, SCHEMA).withColumns({"term": F.lit(1), "n": F.lit(2), "part": F.lit(3), "total": F.lit(4)})
    got = [tuple(r) for r in A.source_divergence(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == divergence(docs)
    few = A.source_divergence(table, most_terms=2).where("part = 'term'").collect()
    assert {tuple(r) for r in few} == {r for r in divergence(docs, most=2) if r[2] == "term"}


def test_empty_table(spark):
    assert A.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
