"""Tokenize a corpus into a token table.

Both functions take a corpus ``(doc_id, text, ...)`` with one row per line.
Tokens never span rows, so a document may be stored as one row or many.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.functions.text import is_kept_token, raw_tokens, token_array


def tokenize(corpus: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: ``doc_id, term`` (plus ``keep`` columns).

    Explodes all pattern runs and filters the kept ones afterwards, which
    keeps scan, split, explode and filter in one generated-code stage.
    """
    cols = ["doc_id", *(keep or [])]
    return (corpus.select(*cols, F.explode(raw_tokens("text")).alias("term"))
            .where(is_kept_token("term")))


def tokenize_positions(corpus: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Token rows with ``pos``, numbering the kept tokens of a line from 1."""
    cols = ["doc_id", *(keep or [])]
    return corpus.select(
        *cols, F.posexplode(token_array("text")).alias("pos", "term")
    ).withColumn("pos", (F.col("pos") + 1).cast("long"))


def contains_any(text_col: str, terms: list[str]) -> Column:
    """Whether the lower-cased text contains one of the terms, alone or in a longer word."""
    return reduce(or_, [F.contains(F.lower(text_col), F.lit(t)) for t in terms], F.lit(False))


def restrict_terms(tokens: DataFrame, terms: list[str] | DataFrame) -> DataFrame:
    """Keep token rows whose term is in ``terms``.

    A Python list becomes an ``IN`` filter (pushed towards the scan); a
    DataFrame of terms becomes a semi-join, which adaptive execution turns into
    a broadcast when the measured term set is small.
    """
    if isinstance(terms, DataFrame):
        return tokens.join(terms.select("term").distinct(), "term", "left_semi")
    return tokens.where(F.col("term").isin(list(terms)))
