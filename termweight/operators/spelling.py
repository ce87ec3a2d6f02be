"""Finding the terms spelled most like a given word.

Two words within ``EDITS`` edits of each other have a common form that each
reaches by deleting at most that many of its first ``PREFIX`` characters. So
words are joined on these shortened forms, and the exact distance is computed
for the pairs found. Words without a form in common are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
PREFIX = 8


def _without_one(word: Column) -> Column:
    """All words that lack one character of ``word`` (itself, if empty)."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(word), F.lit(1))),
                       lambda k: F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.char_length(word))))


def shortened_forms(word: Column, edits: int = EDITS, prefix: int = PREFIX) -> Column:
    """The beginning of ``word`` with up to ``edits`` characters deleted, without repeats."""
    start = F.substring(word, 1, prefix)
    forms = newest = F.array(start)
    for _ in range(edits):
        newest = F.array_distinct(F.flatten(F.transform(newest, _without_one)))
        forms = F.array_union(forms, newest)
    return forms


def closest_terms(words: DataFrame, vocabulary: DataFrame, edits: int = EDITS) -> DataFrame:
    """For each word the most similar term: ``term, suggestion, distance, df``.

    ``vocabulary`` has ``term`` and ``df``. The distance counts inserted,
    deleted and substituted characters. Of equally distant terms the one with
    the greatest ``df`` wins, then the first in code-point order. Words with no
    term within ``edits`` have no row.
    """
    asked = words.select(F.col("term").alias("word")).distinct().select(
        "word", F.explode(shortened_forms(F.col("word"), edits)).alias("form"))
    known = vocabulary.select("term", "df", F.explode(shortened_forms(F.col("term"), edits)).alias("form"))
    near = F.abs(F.char_length("word") - F.char_length("term")) <= edits
    pairs = (known.join(asked, "form").where(near).select("word", "term", "df")
             .withColumn("distance", F.levenshtein("word", "term", edits).cast("long")).where("distance >= 0"))
    best = F.min(F.struct("distance", (-F.col("df")).alias("order"), "term", "df")).alias("best")
    return pairs.groupBy("word").agg(best).select(
        F.col("word").alias("term"), F.col("best.term").alias("suggestion"), "best.distance", "best.df")
