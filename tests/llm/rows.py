"""Small document tables made up for these tests."""

from __future__ import annotations

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int = 60) -> str:
    """Made-up prose that is the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuv", k=rng.randint(2, 8))) for _ in range(words))


def documents(spark, texts, lang="en", source="web"):
    rows = [(k, t, lang, source, len(t) if t is not None else None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, a clashing column."""
    long = " ".join(prose(k, 200) for k in range(60))
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n ", "en", None, 4),
            (4, long, "en", "a", len(long)), (5, prose(5), None, "a", 1), (5, prose(5), None, "a", 1),
            (5, prose(6), "de", "b", 1), (None, prose(7), "en", "b", 1), (8, "x", "en", "b", 1),
            (9, "\n".join([prose(1, 5)] * 9), "en", "b", 1)]
    return spark.createDataFrame([(*r, "kept") for r in rows], COLUMNS + ", size string")
