"""Counting and weighting operators: counts, TF, DF, IDF and TF-IDF.

All are grouped aggregations with map-side partial aggregation, so a term or
document holding a third of all tokens is collapsed to one row per task before
any shuffle. Document frequency is attached to postings by an aggregate and an
equi-join on ``term`` (never a window over ``term``, which would send every
posting of a common term to one task); adaptive execution splits a skewed
``term`` partition of the postings side when needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.functions.weighting import idf, idf_real, tf
from termweight.session import cut_lineage


def doc_word_count(tokens: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences of each term in each document: ``term, doc_id, n``.

    ``keys`` adds grouping columns ahead of the document (for example a
    collection), keeping them in the output.
    """
    group = [*(keys or []), "term", "doc_id"]
    return tokens.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))


def term_frequency(counts: DataFrame, base: str = "e") -> DataFrame:
    """Sublinear TF from a count table: adds ``tf`` = 1 + log(n)."""
    return counts.withColumn("tf", tf("n", base))


def document_frequency(postings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Documents holding each term: ``term, df`` (postings are unique per document).

    When the postings carry their count ``n``, df is computed from it. Both
    sides of the later posting-to-df join then share one identical partial
    aggregation, and Spark reuses its shuffle output instead of scanning and
    tokenizing the corpus a second time.
    """
    group = [*(keys or []), "term"]
    witness = F.count_if(F.col("n") > 0) if "n" in postings.columns else F.count(F.lit(1))
    return postings.groupBy(*group).agg(witness.cast("long").alias("df"))


def inverse_document_frequency(postings: DataFrame, n_docs: Column | int,
                               keys: list[str] | None = None) -> DataFrame:
    """``term, df, idf`` with ``idf = log10(1 + (n_docs div df))``."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return (document_frequency(postings, keys)
            .withColumn("idf", idf(n, F.col("df"))))


def with_document_frequency(postings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Attach ``df`` to every posting by aggregate-and-join on the term."""
    group = [*(keys or []), "term"]
    return postings.join(document_frequency(postings, keys), group)


def tfidf(tf_table: DataFrame, n_docs: Column | int, keys: list[str] | None = None,
          real_division: bool = False) -> DataFrame:
    """TF-IDF postings: adds ``df`` and ``tfidf = tf * idf`` to a TF table.

    No normalisation. With ``real_division`` the IDF uses ``n_docs / df``.
    When ``n_docs < df`` the weight is 0 and the row stays.
    """
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    weight = idf_real(n, F.col("df")) if real_division else idf(n, F.col("df"))
    return (with_document_frequency(tf_table, keys)
            .withColumn("tfidf", F.col("tf") * weight))


def stored_with_document_frequency(postings: DataFrame) -> DataFrame:
    """Attach ``df`` to postings that are stored.

    The frequencies are stored first. Spark then knows their size and sends a small
    vocabulary to the postings, which otherwise all have to be shuffled by term.
    """
    return postings.join(cut_lineage(document_frequency(postings)), "term")


def stored_tfidf(counts: DataFrame, n_docs: Column) -> DataFrame:
    """Stored counts to index: ``term, doc_id, n, tf, df, tfidf`` (base-10 TF)."""
    return (stored_with_document_frequency(counts)
            .select("term", "doc_id", "n", tf("n", "log10").alias("tf"), "df")
            .withColumn("tfidf", F.col("tf") * idf(n_docs, F.col("df"))))


def tfidf_index(tokens: DataFrame, n_docs: Column | int,
                keys: list[str] | None = None) -> DataFrame:
    """Tokens to index: ``term, doc_id, n, tf, df, tfidf`` (base-10 TF)."""
    counts = doc_word_count(tokens, keys)
    return tfidf(term_frequency(counts, "log10"), n_docs, keys)


def vocabulary_statistics(counts: DataFrame, n_docs: Column | int) -> DataFrame:
    """Per term: ``cf`` (total occurrences), ``df`` and ``idf``."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return (counts.groupBy("term")
            .agg(F.sum("n").cast("long").alias("cf"), F.count(F.lit(1)).alias("df"))
            .withColumn("idf", idf(n, F.col("df"))))
