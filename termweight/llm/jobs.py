"""The operators of this subpackage applied to a folder of tables.

Every job takes ``(spark, tables_dir)`` and works on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.llm import (
    decontamination,
    fingerprints,
    language,
    licenses,
    line_dedup,
    main_text,
    mixing,
    personal_data,
    quality,
    ranked_search,
    shingle_join,
    url_rules,
)
from termweight.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontamination.benchmark_passages(_table(spark, tables_dir, "documents"),
                                              _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from its text, declared language and source."""
    return language.document_languages(_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page, from its text, markup, address and host."""
    found = language.page_languages(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("doc_id", "page_id")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of three lines or 50 words that stand in an earlier document."""
    return line_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return shingle_join.near_copies(_table(spark, tables_dir, "documents"), words=4, percent=85)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from each document for a mix with weights 5, 2 and 1 by source."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    return mixing.plan_mix(docs, F.col("words")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far they survive an edit."""
    return fingerprints.edited_likeness(_table(spark, tables_dir, "documents"))


ADDRESS_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by rules for their address or its aliases."""
    rules = spark.createDataFrame(ADDRESS_RULES, "verdict string, host string, path string")
    return url_rules.judge_addresses(_table(spark, tables_dir, "pages"), rules)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in all documents."""
    return personal_data.personal_data(_table(spark, tables_dir, "documents"))


def ranked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, out of all."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))
