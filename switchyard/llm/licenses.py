"""License scan: lines of a text compared with license templates.

A line and a template are compared by the Dice coefficient of their sets of
word pairs, after both are reduced to lower-case letters and digits. Only
templates of about the line's size are compared. A text that lacks the words
most of a template's pairs are made of cannot match it and is not cut into lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Notices by which texts state their license, with SPDX identifiers.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def _words(text: str) -> list[str]:
    return "".join(c.lower() if c.isascii() and c.isalnum() else " " for c in text).split()


def _telling(templates: list[str], least: float) -> list[str]:
    """Words without which no text can have enough of any template's pairs."""
    found: set[str] = set()
    for template in templates:
        words = _words(template)
        pairs = set(zip(words, words[1:]))
        for word in sorted(set(words), key=lambda w: (w not in found, -len(w), w)):
            if sum(bool(found & set(p)) for p in pairs) > (1 - least) * len(pairs):
                break
            found.add(word)
    return sorted(found)


def _pairs(line: Column) -> Column:
    words = F.filter(F.split(F.regexp_replace(F.lower(line), "[^a-z0-9]+", " "), " "), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))


def license_notices(docs: DataFrame, similarity: float = 0.9, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """(doc_id, licenses, n_notices, dice) for every document.

    ``licenses`` are the sorted identifiers of the templates that a line of the
    text, or the whole text, matches best with a Dice coefficient of at least
    ``similarity``; on a tie, all of them. ``n_notices`` counts such lines, and
    ``dice`` is the best coefficient. A text without any, or a null text, has an
    empty list, 0 and null.
    """
    known = [(name, sorted({" ".join(p) for p in zip(_words(t), _words(t)[1:])})) for name, ts in templates.items() for t in ts]
    least = similarity / (2 - similarity)  # share of a template's pairs that a match must have
    telling = "(?i)" + "|".join(_telling([t for ts in templates.values() for t in ts], least))
    table = F.array(*(F.struct(F.lit(n).alias("name"), F.array(*map(F.lit, p)).alias("pairs")) for n, p in known))
    longest = max(len(p) for _, p in known)

    def matches(pairs: Column) -> Column:
        fitting = F.filter(table, lambda t: (F.size(t["pairs"]) >= least * F.size(pairs)) & (F.size(pairs) >= least * F.size(t["pairs"])))
        scored = F.transform(fitting, lambda t: F.struct((2 * F.size(F.array_intersect(pairs, t["pairs"])) / (F.size(pairs) + F.size(t["pairs"]))).alias("dice"), t["name"].alias("name")))
        return F.filter(scored, lambda m: m["dice"] >= similarity)

    text = F.col("text")
    none = F.array().cast("array<string>")
    # A notice wrapped over several lines is found when it is the whole text.
    whole = F.when(F.contains(text, F.lit("\n")) & (F.length(text) <= 40 * longest), F.array(text)).otherwise(none)
    lines = F.when(text.rlike(telling), F.concat(F.filter(F.split(text, "\n"), lambda x: x.rlike(telling)), whole))
    candidates = docs.select(F.col("doc_id").cast("long"), F.explode(lines).alias("line"))
    found = candidates.select("doc_id", matches(_pairs(F.col("line"))).alias("found")).where("size(found) > 0")
    found = found.withColumn("best", F.array_max("found")["dice"])
    names = F.transform(F.filter("found", lambda m: m["dice"] == F.col("best")), lambda m: m["name"])
    found = found.groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(names)))).alias("licenses"), F.count("*").alias("n_notices"), F.max("best").alias("dice")
    )
    return docs.select(F.col("doc_id").cast("long")).join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "dice"
    )
