"""Stored weight tables: ``term#####doc<TAB>value`` lines.

Earlier index builds left count, TF and TF-IDF tables as text lines under one
folder per build. This module assigns every stored line to its build, parses
it into typed rows and classifies the lines it cannot use.

Parsing rules for one line:

* trim characters up to U+0020 at both ends and lower-case the line;
* split at the first ``#####``: the term is the text before it;
* split the rest at its last tab: document id before, value after, each
  trimmed; document ids may hold ``#####`` or tabs and still parse;
* reject blank lines, lines without ``#####`` or without that tab, lines with
  an empty term and values that are not finite decimal numbers (optional sign,
  digits, point, exponent; ``nan``, ``infinity`` and ``1,5`` are rejected).

A line belongs to build B when its path lies under B's folder; lines under a
path component (after that folder) starting with ``_`` or ``.`` are hidden
(task-attempt leftovers, checksum files) and never parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.functions.text import trim_control
from termweight.operators.tokens import contains_any

DELIMITER = "#####"

# A finite decimal number: optional sign, digits with an optional point (or a
# point followed by digits), optional exponent. Lines are lower-cased first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?$"

# Reasons a stored line is rejected, in the order they are tested.
REJECT_REASONS = ("orphan", "hidden", "blank", "no_delimiter", "no_value",
                  "empty_term", "bad_number")

KINDS = ("count", "tf_ln", "tf_log10", "tfidf")


def _ancestors(path: Column) -> Column:
    """Every proper ancestor folder of a '/'-separated path."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def assign_paths(paths: DataFrame, builds: DataFrame) -> DataFrame:
    """Map distinct line paths to the build whose folder holds them.

    Works on distinct paths (one row per stored file), not on lines: each path
    is expanded into its ancestor folders and equi-joined with the build
    folders, so no range or nested-loop join is needed. When build folders
    nest, the deepest one wins. ``hidden`` marks paths with a component after
    the build folder that starts with '_' or '.'.

    Returns ``path, build_id, kind, n_docs, built_at, dir, hidden``.
    """
    folders = builds.select(
        F.regexp_replace("dir", "/+$", "").alias("dir"),
        "build_id", "kind", "n_docs", "built_at")
    candidates = (paths.select("path", F.explode(_ancestors(F.col("path"))).alias("dir"))
                  .where(F.col("dir") != "")
                  .join(folders, "dir"))
    deepest = (candidates.groupBy("path")
               .agg(F.max_by(F.struct("dir", "build_id", "kind", "n_docs", "built_at"),
                             F.struct(F.length("dir"), F.col("build_id"))).alias("b"))
               .select("path", "b.*"))
    rest = F.expr("substring(path, length(dir) + 2)")
    hidden = F.exists(F.split(rest, "/"),
                      lambda c: c.startswith("_") | c.startswith("."))
    return deepest.withColumn("hidden", hidden)


def parse_fields(line: Column, fold_case: bool = True) -> dict[str, Column]:
    """Column expressions for the parts of a stored line.

    Returns a dict with ``clean`` (trimmed and, with ``fold_case``,
    lower-cased line), ``term``, ``doc_id``, ``value`` and the test columns
    ``has_delim`` and ``has_tab``.
    """
    clean = trim_control(line)
    if fold_case:
        clean = F.lower(clean)
    at = F.instr(clean, DELIMITER)
    has_delim = at > 0
    term = F.when(has_delim, clean.substr(F.lit(1), at - 1))
    rest = F.when(has_delim, clean.substr(at + len(DELIMITER), F.length(clean)))
    has_tab = F.coalesce(F.instr(rest, "\t") > 0, F.lit(False))
    value_raw = F.substring_index(rest, "\t", -1)
    doc_raw = rest.substr(F.lit(1), F.length(rest) - F.length(value_raw) - 1)
    value_text = F.lower(trim_control(value_raw))
    value = F.when(value_text.rlike(DECIMAL_PATTERN), value_text.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return {
        "clean": clean,
        "term": term,
        "doc_id": F.when(has_tab, trim_control(doc_raw)),
        "value": F.when(has_tab & finite, value),
        "has_delim": has_delim,
        "has_tab": has_tab,
    }


def classify(lines: DataFrame, line_col: str = "line", keep_empty_term: bool = False) -> DataFrame:
    """Add ``term, doc_id, value, reason`` to lines that already carry
    ``build_id`` and ``hidden`` (null build_id marks an orphan line).

    ``reason`` is null for a kept line, else the first rejection reason that
    applies. ``keep_empty_term`` accepts lines whose term is empty.
    """
    p = parse_fields(F.col(line_col))
    parsed = lines.select("*", p["clean"].alias("_clean"), p["term"].alias("term"),
                          p["doc_id"].alias("doc_id"), p["value"].alias("value"),
                          p["has_delim"].alias("_has_delim"), p["has_tab"].alias("_has_tab"))
    reason = (F.when(F.col("build_id").isNull(), "orphan")
              .when(F.col("hidden"), "hidden")
              .when(F.col("_clean") == "", "blank")
              .when(~F.col("_has_delim"), "no_delimiter")
              .when(~F.col("_has_tab"), "no_value"))
    if not keep_empty_term:
        reason = reason.when(F.col("term") == "", "empty_term")
    reason = reason.when(F.col("value").isNull(), "bad_number")
    return parsed.withColumn("reason", reason).drop("_clean", "_has_delim", "_has_tab")


def lines_with_builds(lines: DataFrame, builds: DataFrame) -> DataFrame:
    """Stored lines joined with their build (left join: orphans keep nulls).

    The path-to-build map has one row per stored file; it is joined to the
    lines on ``path``.
    """
    paths = lines.select("path").distinct()
    mapping = assign_paths(paths, builds)
    return lines.join(mapping, "path", "left")


def read_weights(lines: DataFrame, builds: DataFrame, keep_empty_term: bool = False) -> DataFrame:
    """Every stored line a build can use, parsed into typed rows.

    Returns ``build_id, kind, path, line_no, term, doc_id, value``; repeated
    lines stay repeated.
    """
    rows = classify(lines_with_builds(lines, builds), keep_empty_term=keep_empty_term)
    return (rows.where(F.col("reason").isNull())
            .select("build_id", "kind", "path", "line_no", "term", "doc_id", "value"))


def quarantine(lines: DataFrame, builds: DataFrame) -> DataFrame:
    """Every stored line :func:`read_weights` rejects, with its reason.

    Returns ``path, line_no, line, reason``; together with the kept rows it
    holds every stored line exactly once.
    """
    rows = classify(lines_with_builds(lines, builds))
    return (rows.where(F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason"))


def read_weight_folder(spark: SparkSession, path: str, fold_case: bool = True,
                       keep_empty_term: bool = False, terms: list[str] | None = None) -> DataFrame:
    """Parse a folder of stored weight lines (as written by this package).

    Hidden files are skipped by Spark's file listing. With ``fold_case=False``
    the line is only trimmed, so document ids keep their case. With ``terms``
    (in lower case), lines that can't be of one of them are dropped unparsed.

    Returns ``path, term, doc_id, value``.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    if terms is not None:
        raw = raw.where(contains_any("line", [term + DELIMITER for term in terms]))
    p = parse_fields(F.col("line"), fold_case=fold_case)
    rows = raw.select(
        "path", p["term"].alias("term"), p["doc_id"].alias("doc_id"), p["value"].alias("value"),
        p["has_delim"].alias("ok_delim"), p["has_tab"].alias("ok_tab"))
    keep = F.col("ok_delim") & F.col("ok_tab") & F.col("value").isNotNull()
    if not keep_empty_term:
        keep = keep & (F.col("term") != "")
    return rows.where(keep).select("path", "term", "doc_id", "value")
