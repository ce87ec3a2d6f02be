"""From raw documents to a training mix, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It
works on all rows the stage before it kept; between stages the rows are stored
as Parquet in the shared folder. All stages but the last return the columns of
``documents``; the last adds the mix's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.llm.decontamination import remove_contaminated, without
from termweight.llm.language import document_languages
from termweight.llm.line_dedup import remove_repeated_passages
from termweight.llm.mixing import mixed_documents, plan_mix, word_count
from termweight.llm.shingle_join import near_copies
from termweight.session import TemporaryTables, table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    Null, empty and blank texts are among them. Rows that share an id, or have
    none, go only if this holds for all of them. An empty table stays empty.
    """
    with TemporaryTables(spark) as tables:
        unknown = tables.keep(document_languages(docs).groupBy("doc_id")
                              .agg(F.bool_or("accepted").alias("accepted")).where("not accepted"))
    return without(docs, unknown)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents left without text.

    Other documents stay as they are, null and empty texts too. Repeated rows
    are cut alike. An empty table stays empty.
    """
    kept = remove_repeated_passages(docs).where("n_removed = 0 or trim(text) <> ''")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Of rows that repeat both id and text one stays. Texts without words are no
    copies of each other. An empty table stays empty.
    """
    with TemporaryTables(spark) as tables:
        groups = tables.keep(near_copies(docs))
    kept = without(docs, groups.where("doc_id <> component_id"))
    repeated = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return without(kept, repeated).unionByName(once.dropDuplicates(["doc_id", "text"]))


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items.

    Rows that share an id go together. Null and empty texts stay, as does
    everything if there are no items. An empty table stays empty.
    """
    return remove_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for.

    A null source is a source of its own; texts without words are never taken.
    An empty table gives an empty mix.
    """
    return mixed_documents(plan_mix(docs, word_count(F.col("text"))))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of tables.

    Only the mix stays in the shared folder.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    with TemporaryTables(spark) as stages:
        for _, stage in STAGES[:-1]:
            with TemporaryTables(spark) as tables:
                docs = tables.keep(stage(spark, docs, tables_dir))
        return stages.keep(STAGES[-1][1](spark, docs, tables_dir))
