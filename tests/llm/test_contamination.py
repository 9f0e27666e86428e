"""Benchmark matches against a plain scan; all items and texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in "stone cloud river market light paper window garden".split() for b in "s er ing ed ly est ful".split()]


def _prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _pairs(text: str) -> set:
    words = text.lower().replace(".", " ").replace("?", " ").split()
    return set(zip(words, words[1:]))


def test_one_long_item_or_more_parts_change_no_other_match(spark, monkeypatch):
    from switchyard.llm import contamination

    items = [(i, f"{_prose(i, 12)}? {_prose(1000 + i, 8)}.") for i in range(50)]
    texts = [(i, _prose(5000 + i, 800)) for i in range(60)]
    for i in range(0, 60, 3):
        texts[i] = (i, f"{texts[i][1]} {items[i % 50][1].upper()} {_prose(7000 + i, 300)}")
    texts += [(100, None), (101, ""), (102, "word"), (103, items[7][1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")

    def found(rows):
        return {(r.doc_id, r.item_id) for r in contamination.benchmark_matches(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()}

    want = {(d, i) for d, text in texts for i, item in items if text and _pairs(item) <= _pairs(text)}
    assert len(want) >= 21
    assert found(items) == want
    extra = items + [(900, _prose(900, 3000)), (901, None), (902, "one"), items[3]]
    assert found(extra) == want
    monkeypatch.setattr(contamination, "PART_BYTES", 9000)
    assert found(extra) == want
