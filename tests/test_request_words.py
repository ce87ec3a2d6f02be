"""Phrases and misspelt words of search requests. The texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from termweight.operators.spelling import closest_terms, shortened_forms


def edits(a: str, b: str) -> int:
    """Insertions, deletions and substitutions that turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_words_close_to_each_other_share_a_form(spark):
    """Random edits anywhere in short and long words, with accents and characters beyond 16 bits."""
    rng = random.Random(6)
    rows = []
    for _ in range(400):
        word = other = "".join(rng.choices("abcdé́𝒳", k=rng.randint(1, 14)))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(other))
            other = other[:at] + rng.choice(["", "a", "é"]) + other[at + rng.randint(0, 1):]
        rows.append((word, other))
    found = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", F.levenshtein("a", "b").alias("d"),
        F.arrays_overlap(shortened_forms(F.col("a")), shortened_forms(F.col("b"))).alias("met")).collect()
    assert all(r.d == edits(r.a, r.b) and (r.met or r.d > 2) for r in found)


def test_suggestion_order(spark):
    known = spark.createDataFrame([("fox", 3), ("box", 9), ("cox", 9), ("fo", 1), ("a", 5), ("b", 5)], "term string, df long")
    asked = spark.createDataFrame([("foxzq",), ("xof",), ("zox",), ("c",), ("elephant",)], "term string")
    assert sorted(tuple(r) for r in closest_terms(asked, known).collect()) == [
        ("c", "a", 1, 5), ("foxzq", "fox", 2, 3), ("xof", "box", 2, 9), ("zox", "box", 1, 9)]
