"""Corpus sources: document-tagged lines from tables or text folders.

A corpus is a DataFrame ``(doc_id, text)`` where one document may span many
rows (one per line). The sources here produce that shape from

* a file listing plus a table of file lines (``corpus_files`` /
  ``corpus_lines``): the corpus directory as stored in tables;
* a folder of text files, one file per document, read with Spark's text
  source;
* any table with an id column and a text column (each cell is split into
  lines, so tokens never span a line break).

Hidden files, whose base name starts with ``_`` or ``.``, are never part of a
corpus. The document id of a file is its base name with case kept, so files
sharing a base name in different folders form one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweight.functions.text import base_name, is_visible_path, split_lines
from termweight.session import cut_lineage, table_path

# A document with more bytes of text than this is not put into one task with all its lines.
LARGE_DOCUMENT = 1 << 24
# Bytes of text in a partition of whole documents: no more than MOST_TEXT, about, and
# LEAST_TEXT or more where that gives work to all cores.
LEAST_TEXT, MOST_TEXT = 1 << 20, 1 << 23


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def visible_files(files: DataFrame) -> DataFrame:
    """Listed files whose base name is not hidden, with their doc_id."""
    return (files.where(is_visible_path("path"))
            .withColumn("doc_id", base_name("path")))


def corpus_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each (path, line_no) of a visible listed file once.

    The visibility test runs on the line rows before the join, and the join is
    a semi-join against the listed paths (far fewer than lines; adaptive
    execution broadcasts them when their measured size allows).

    Returns ``doc_id, path, line_no, text``.
    """
    listed = files.select("path")
    return _as_corpus(distinct_lines(lines.where(is_visible_path("path")).join(listed, "path", "left_semi")))


def distinct_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``path, line_no, line`` and the columns ``keep``, each (path, line_no) once.

    Rows repeating a (path, line_no) are exact copies, so a plain ``distinct``
    keeps one of each. The rows are dealt out by that key first, which spreads a
    huge file evenly. Copies are then looked for among the rows of a shuffle
    partition, whose size is bounded, and not among all text of an input split.
    """
    return lines.select("path", "line_no", "line", *(keep or [])).repartition("path", "line_no").distinct()


def _as_corpus(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return lines.select(base_name("path").alias("doc_id"), "path", "line_no", F.col("line").alias("text"), *(keep or []))


def corpus_by_document(files: DataFrame, lines: DataFrame, keep: list[str] | None = None) -> list[DataFrame]:
    """The rows of :func:`corpus_lines` in two parts, for grouping by document.

    In the first part all lines of a document are in one partition, so grouping
    by ``doc_id`` and more needs no further shuffle. The second part has the
    documents of more than ``LARGE_DOCUMENT`` bytes, whose lines are spread evenly.
    The paths of these and of unlisted files are stored as a small table first.
    ``keep`` names further columns of the lines, which are the same in copies.
    """
    lines = lines.where(is_visible_path("path"))
    listed = files.select("path").distinct().withColumn("listed", F.lit(True))
    size = F.sum("size").over(Window.partitionBy(base_name("path")))
    sizes = cut_lineage(lines.groupBy("path").agg(F.sum(F.octet_length("line")).alias("size")))
    apart = cut_lineage(sizes.join(listed, "path", "left").withColumn("size", size)
                        .where(F.col("listed").isNull() | (F.col("size") > LARGE_DOCUMENT)).select("path", "listed"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    parts = max(math.ceil(total / MOST_TEXT), min(math.ceil(total / LEAST_TEXT), lines.sparkSession.sparkContext.defaultParallelism))
    together = _as_corpus(lines.join(apart, "path", "left_anti"), keep).repartition(parts, "doc_id").distinct()
    spread = lines.join(apart.where("listed"), "path", "left_semi")
    return [together, _as_corpus(distinct_lines(spread, keep), keep)]


def count_documents(files: DataFrame) -> Column:
    """N: distinct doc_id among visible listed files, empty files included.

    Returned as a scalar-subquery column so it can sit inside a larger plan;
    Spark evaluates it once, as its own small job.
    """
    return (visible_files(files)
            .select(F.count_distinct("doc_id").alias("n_docs"))
            .scalar())


def corpus_from_table(table: DataFrame, id_col: str, text_col: str,
                      distinct_rows: list[str] | None = None) -> DataFrame:
    """Any (id, text) table as a corpus ``doc_id, text``.

    Each cell is split into lines at line breaks; rows sharing an id are one
    document. ``distinct_rows`` names columns whose repeated combinations are
    counted once (for logs that may hold exact copies); they must include the
    id and text columns.
    """
    source = table
    if distinct_rows:
        source = source.select(*distinct_rows).distinct()
    return source.select(F.col(id_col).alias("doc_id"),
                         F.explode(split_lines(text_col)).alias("text"))


def documents_in_table(table: DataFrame, id_col: str) -> Column:
    """N for a table corpus: distinct ids, rows without tokens included."""
    return table.select(F.count_distinct(id_col).alias("n_docs")).scalar()


def read_text_folder(spark: SparkSession, path: str, full_path_ids: bool = False) -> DataFrame:
    """A folder (or glob) of text files as a corpus ``doc_id, path, text``.

    One row per line, split at \\n, \\r\\n and \\r by Spark's text source; files
    at any depth are read, hidden files and folders skipped. ``doc_id`` is the file's
    base name (``full_path_ids=True`` keeps the whole path instead). The
    metadata column holds the name URL-encoded, so it is decoded, keeping a
    literal '+' intact.
    """
    df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    decoded = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    doc_id = decoded if full_path_ids else base_name(decoded)
    return df.where(is_visible_path(decoded)).select(doc_id.alias("doc_id"), decoded.alias("path"), "text")


def text_folder_files(spark: SparkSession, path: str, full_path_ids: bool = False) -> DataFrame:
    """The file listing of a text folder, empty files included: ``path, doc_id``.

    Empty files give no lines but still count as documents. The listing comes
    from the text source's file index, which Spark builds on the driver for
    any file scan; only the file names are used, never their contents.
    """
    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    listing = spark.createDataFrame([(f,) for f in files], "file_path string")
    decoded = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    plain = F.regexp_replace(decoded, "^file:(//)?", "")
    doc_id = plain if full_path_ids else base_name(plain)
    return listing.where(is_visible_path(plain)).select(plain.alias("path"), doc_id.alias("doc_id"))
