"""Keyword search over a TF-IDF index.

A query is a set of tokens (same token rule as the corpus) with OR semantics;
a document's score is the sum of its index weights over the matched terms.
Results are not ranked unless a top-k is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_terms(index: DataFrame, terms: list[str], term_col: str = "term") -> DataFrame:
    """Index rows whose term is one of the query tokens (whole word).

    An ``IN`` filter on a literal list: it reaches a Parquet scan as a pushed
    filter, and an index stored sorted by term skips row groups.
    """
    return index.where(F.col(term_col).isin(list(terms)))


def search(index: DataFrame, terms: list[str], weight_col: str = "tfidf",
           keys: list[str] | None = None) -> DataFrame:
    """``doc_id, score``: summed weights of the matching rows per document.

    Documents without a match are absent; an empty token list gives no rows.
    ``keys`` adds grouping columns (for example the build of each row).
    """
    group = [*(keys or []), "doc_id"]
    return (match_terms(index, terms)
            .groupBy(*group).agg(F.sum(weight_col).alias("score")))


# Decimal places kept when ranking by a summed score: sums of the same
# weights added in a different order differ in the last bits, and equal
# scores must tie (and fall back to the tie-break column) on every run.
RANK_DECIMALS = 9


def rank_key(score_col: str) -> Column:
    """Descending ranking key for a summed score, stable under summation order."""
    return F.round(F.col(score_col), RANK_DECIMALS).desc()


def top_k(scores: DataFrame, k: int, order: list, partition: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """Rank rows by ``order`` (within ``partition``) and keep ranks 1..k.

    Without a partition the global top k comes from a take-ordered plan (each
    task keeps its own k best). With one, the row-number filter lets Spark
    insert a per-task group limit before the shuffle, so a partition with
    many rows sends at most k of them per task.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return (scores.withColumn(rank_col, F.row_number().over(w).cast("long"))
                .where(F.col(rank_col) <= k))
    best = scores.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("long"))
