"""Jobs over the corpus directory tables (``corpus_files``, ``corpus_lines``).

Every job takes the session and the folder holding the tables, plus its own
parameters, and returns a DataFrame. Jobs that store tables write them under
the shared job folder (see :mod:`termweight.session`) unless given a path.

Corpus rules shared by all jobs: only visible files (base name not starting
with ``_`` or ``.``) listed in ``corpus_files``; the document id is the base
name with case kept, so files sharing it form one document; each
(path, line_no) counts once; null lines give no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.functions.text import collection_of, query_tokens
from termweight.functions.weighting import idf, tf_log10
from termweight.operators import search as search_ops
from termweight.operators import similarity
from termweight.operators.tokens import contains_any, restrict_terms, tokenize, tokenize_positions
from termweight.operators.weighting import (
    doc_word_count,
    document_frequency,
    inverse_document_frequency,
    stored_tfidf,
    stored_with_document_frequency,
    term_frequency,
    tfidf_index,
)
from termweight.operators.weighting import vocabulary_statistics as vocabulary_stats
from termweight.plans.defaults import most_asked_query
from termweight.session import cut_lineage, folder_complete, job_folder, new_job_folder, table_path
from termweight.sources import sinks
from termweight.sources.corpus import (
    corpus_by_document,
    corpus_lines,
    count_documents,
    load_table,
    visible_files,
)
from termweight.sources.stored import read_weight_folder


def corpus_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The file listing and the line table."""
    return (load_table(spark, tables_dir, "corpus_files"),
            load_table(spark, tables_dir, "corpus_lines"))


def corpus_tokens(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    files, lines = corpus_tables(spark, tables_dir)
    return tokenize(corpus_lines(files, lines), keep)


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_id, n`` over the corpus.

    The terms of all but very large documents are counted where their lines
    meet, so that lines are shuffled and not their counts too.
    """
    together, spread = corpus_by_document(*corpus_tables(spark, tables_dir))
    return doc_word_count(tokenize(together)).unionByName(doc_word_count(tokenize(spread)))


def corpus_n_docs(spark: SparkSession, tables_dir: str, n_docs: int | None = None):
    """N as a column: the given value (checked) or the counted documents."""
    if n_docs is not None:
        if n_docs < 1:
            raise ValueError("n_docs must be at least 1")
        return F.lit(int(n_docs)).cast("long")
    return count_documents(load_table(spark, tables_dir, "corpus_files"))


def corpus_index(spark: SparkSession, tables_dir: str, n_docs: int | None = None,
                 terms: list[str] | DataFrame | None = None) -> DataFrame:
    """``term, doc_id, n, tf, df, tfidf`` of the corpus.

    With ``terms``, only those terms are weighted.
    This is exact: a term's df and weights depend only on its own postings,
    so a search never builds the full index. Of a list of terms, lines that
    contain none are dropped before copies of lines are removed, so that only
    matching lines are shuffled. Otherwise the terms are counted where the lines
    of a document meet, and the counts are stored.
    """
    n = corpus_n_docs(spark, tables_dir, n_docs)
    if isinstance(terms, list):
        files, lines = corpus_tables(spark, tables_dir)
        tokens = tokenize(corpus_lines(files, lines.where(contains_any("line", terms))))
        return tfidf_index(restrict_terms(tokens, terms), n)
    counts = corpus_counts(spark, tables_dir)
    return stored_tfidf(cut_lineage(counts if terms is None else restrict_terms(counts, terms)), n)


def default_corpus_query(spark: SparkSession, tables_dir: str) -> str | None:
    return most_asked_query(load_table(spark, tables_dir, "search_requests"), None)


# ---------------------------------------------------------------- readers


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document-tagged lines: ``doc_id, path, line_no, text``."""
    files, lines = corpus_tables(spark, tables_dir)
    return corpus_lines(files, lines)


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_docs, n_files, n_empty, n_hidden`` of the listing."""
    files, lines = corpus_tables(spark, tables_dir)
    with_lines = lines.select("path").distinct().withColumn("has_lines", F.lit(True))
    listed = (files.join(with_lines, "path", "left")
              .withColumn("visible", ~(F.substring_index("path", "/", -1).startswith("_")
                                       | F.substring_index("path", "/", -1).startswith(".")))
              .withColumn("doc_id", F.substring_index("path", "/", -1)))
    return listed.agg(
        F.count_distinct(F.when(F.col("visible"), F.col("doc_id"))).alias("n_docs"),
        F.count(F.when(F.col("visible"), True)).alias("n_files"),
        F.count(F.when(F.col("visible") & F.col("has_lines").isNull(), True)).alias("n_empty"),
        F.count(F.when(~F.col("visible"), True)).alias("n_hidden"))


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token table: ``path, line_no, pos, doc_id, term``."""
    files, lines = corpus_tables(spark, tables_dir)
    toks = tokenize_positions(corpus_lines(files, lines), keep=["path", "line_no"])
    return toks.select("path", "line_no", "pos", "doc_id", "term")


# ---------------------------------------------------------------- stored jobs


def _store_and_export(spark: SparkSession, table: DataFrame, name: str, value_col: str,
                      output_dir: str | None, table_dir: str | None) -> DataFrame:
    """Write a weight table as Parquet, export its text lines, return the stored copy."""
    table_dir = table_dir or new_job_folder(spark, name, "table")
    output_dir = output_dir or new_job_folder(spark, name, "lines")
    sinks.write_table(table, table_dir)
    stored = spark.read.parquet(table_dir)
    sinks.write_weights(stored, output_dir, value_col)
    return stored


def doc_word_count_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       table_dir: str | None = None) -> DataFrame:
    """Count each term in each document and store the count table.

    Writes ``term#####doc_id<TAB>n`` lines in key order to ``output_dir``
    (replacing it) and returns ``term, doc_id, n``.
    """
    counts = corpus_counts(spark, tables_dir)
    return _store_and_export(spark, counts, "doc_word_count", "n", output_dir, table_dir)


def term_frequency_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       table_dir: str | None = None) -> DataFrame:
    """Sublinear TF ``1 + ln n`` per term and document, stored as a table."""
    tf = term_frequency(corpus_counts(spark, tables_dir), "e").select("term", "doc_id", "tf")
    return _store_and_export(spark, tf, "term_frequency", "tf", output_dir, table_dir)


def corpus_state(spark: SparkSession, tables_dir: str) -> str:
    """What tells one state of the corpus tables from another: their files' names, sizes and times.

    Only the files' footers are read.
    """
    marks = []
    for name in ("corpus_files", "corpus_lines"):
        stored = spark.read.parquet(table_path(tables_dir, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        mark = stored.agg(F.sum(F.xxhash64(*stored.columns).cast("decimal(38,0)"))).first()[0]
        marks.append(f"{int(mark or 0):x}")
    return "_".join(marks)


def _holds_state(spark: SparkSession, tf_table: str, state: str) -> bool:
    """Whether a finished TF table was built from this state of the corpus."""
    if not folder_complete(spark, tf_table):
        return False
    stored = spark.read.parquet(tf_table)
    row = stored.select("corpus").first() if "corpus" in stored.columns else None
    return row is not None and row["corpus"] == state


def tfidf_index_job(spark: SparkSession, tables_dir: str, n_docs: int | None = None,
                    output_dir: str | None = None, resume: bool | None = None) -> DataFrame:
    """Build and store the TF table and the TF-IDF index of the corpus.

    Stage 1 stores the base-10 TF table (Parquet, plus ``tf`` text lines);
    stage 2 reads it back, attaches document frequency and stores the index
    (Parquet sorted by term, plus ``index`` text lines).

    A run after a stop goes on from a finished TF table and doesn't read the
    corpus lines again, if the table was built from the same corpus files.
    Without ``output_dir``, TF tables are kept in the shared folder by the state
    of the corpus, and all else goes to a new folder. The text lines are always
    written anew, as a run may have stopped before them. ``resume=True`` takes
    any finished TF table in ``output_dir`` without looking at the corpus
    lines; ``resume=False`` always builds it.

    Returns ``term, doc_id, tf, df, tfidf``.
    """
    root = output_dir or new_job_folder(spark, "tfidf_index")
    state = "" if resume and output_dir else corpus_state(spark, tables_dir)
    shared = output_dir is None and resume is not False
    tf_table = job_folder(spark, "tfidf_index_terms", state) if shared else f"{root}/tf_table"
    index_table = f"{root}/index_table"
    n = corpus_n_docs(spark, tables_dir, n_docs)
    ready = resume is not False and (folder_complete(spark, tf_table) if not state
                                     else _holds_state(spark, tf_table, state))
    if not ready:
        state = state or corpus_state(spark, tables_dir)
        tf = term_frequency(corpus_counts(spark, tables_dir), "log10")
        sinks.write_table(tf.select("term", "doc_id", "n", "tf", F.lit(state).alias("corpus")), tf_table)
    stored_tf = spark.read.parquet(tf_table)
    # Weights are worked out after sorting, as counts take less room on the way.
    with sinks.in_key_order(stored_with_document_frequency(stored_tf.select("term", "doc_id", "n"))) as counts:
        tf = tf_log10("n")
        ordered = counts.select("term", "doc_id", tf.alias("tf"), "df", (tf * idf(n, F.col("df"))).alias("tfidf"))
        sinks.write_ordered_weights(ordered, f"{root}/tf", "tf")
        sinks.write_table(ordered, index_table)
        sinks.write_ordered_weights(ordered, f"{root}/index", "tfidf")
    return spark.read.parquet(index_table)


def stored_counts_round_trip(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Write the count table as text lines and read it back as later jobs see it.

    Read-back folds document ids to lower case and trims them, so counts of
    names differing only by case add up. Returns ``term, doc_id, n``.
    """
    out = output_dir or new_job_folder(spark, "stored_counts_round_trip", "lines")
    sinks.write_weights(cut_lineage(corpus_counts(spark, tables_dir)), out, "n")
    back = read_weight_folder(spark, out, fold_case=True)
    return (back.groupBy("term", "doc_id")
            .agg(F.sum("value").cast("long").alias("n")))


# ---------------------------------------------------------------- weights


def term_frequency_log10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_id, n, tf`` with ``tf = 1 + log10 n``."""
    return corpus_counts(spark, tables_dir).withColumn("tf", tf_log10("n"))


def document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, df``: documents holding each term."""
    return document_frequency(corpus_counts(spark, tables_dir))


def inverse_document_frequency_job(spark: SparkSession, tables_dir: str,
                                   n_docs: int | None = None) -> DataFrame:
    """``term, df, idf`` with ``idf = log10(1 + (N div df))``."""
    return inverse_document_frequency(corpus_counts(spark, tables_dir),
                                      corpus_n_docs(spark, tables_dir, n_docs))


def tfidf_real_division(spark: SparkSession, tables_dir: str, n_docs: int | None = None) -> DataFrame:
    """``term, doc_id, tfidf, tfidf_int``: real-division IDF next to the stored one."""
    n = corpus_n_docs(spark, tables_dir, n_docs)
    counts = cut_lineage(corpus_counts(spark, tables_dir)).withColumn("tf", tf_log10("n"))
    with_df = counts.join(document_frequency(counts), "term")
    return with_df.select(
        "term", "doc_id",
        (F.col("tf") * F.log10(1.0 + n.cast("double") / F.col("df"))).alias("tfidf"),
        (F.col("tf") * idf(n, F.col("df"))).alias("tfidf_int"))


def vocabulary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, cf, df, idf`` per term."""
    return vocabulary_stats(corpus_counts(spark, tables_dir), corpus_n_docs(spark, tables_dir))


def tfidf_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate TF-IDF index per collection folder, each with its own N.

    Returns ``collection, term, doc_id, tfidf``.
    """
    files, lines = corpus_tables(spark, tables_dir)
    together, spread = [doc_word_count(tokenize(part.withColumn("collection", collection_of("path")), keep=["collection"]),
                                       ["collection"]) for part in corpus_by_document(files, lines)]
    n_per_collection = (visible_files(files)
                        .groupBy(collection_of("path").alias("collection"))
                        .agg(F.count_distinct("doc_id").alias("n_c")))
    counts = term_frequency(cut_lineage(together.unionByName(spread)), "log10")
    with_df = counts.join(document_frequency(counts, ["collection"]), ["collection", "term"])
    return (with_df.join(n_per_collection, "collection")
            .select("collection", "term", "doc_id",
                    (F.col("tf") * idf(F.col("n_c"), F.col("df"))).alias("tfidf")))


# ---------------------------------------------------------------- search


def corpus_search(spark: SparkSession, tables_dir: str, query: str | None = None,
                  n_docs: int | None = None) -> DataFrame:
    """Index the corpus and score one query against it: ``doc_id, score``.

    Only the query's terms are counted and weighted, which gives exactly the
    full index's weights for them. The default query is the one asked most
    often against the live corpus in the search log.
    """
    if query is None:
        query = default_corpus_query(spark, tables_dir)
    terms = query_tokens(spark, query)
    index = corpus_index(spark, tables_dir, n_docs, terms=terms)
    return search_ops.search(index, terms)


def search_explain(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Each matched term's contribution: ``doc_id, term, df, tfidf``."""
    if query is None:
        query = default_corpus_query(spark, tables_dir)
    terms = query_tokens(spark, query)
    index = corpus_index(spark, tables_dir, terms=terms)
    return index.select("doc_id", "term", "df", "tfidf")


def pseudo_relevance_feedback(spark: SparkSession, tables_dir: str, query: str | None = None,
                              top_docs: int = 10, expand_terms: int = 5) -> DataFrame:
    """Expand a query with the strongest terms of its top results; search again.

    Round 1 scores the query and takes the ``top_docs`` best documents; the
    ``expand_terms`` terms (not already in the query) with the greatest summed
    weight over those documents join the query for round 2. Each step builds
    the index only for the terms it needs: the query's, then the vocabulary
    of the top documents (kept as a DataFrame and semi-joined, never
    collected), then the expanded query's. Only the top document ids and the
    feedback terms, both bounded by their parameters, reach the driver.
    Returns ``doc_id, score``.
    """
    if query is None:
        query = default_corpus_query(spark, tables_dir)
    terms = query_tokens(spark, query)
    if not terms:
        return spark.createDataFrame([], "doc_id string, score double")
    first = search_ops.search(corpus_index(spark, tables_dir, terms=terms), terms)
    best = [r["doc_id"] for r in search_ops.top_k(
        first, top_docs, [search_ops.rank_key("score"), F.col("doc_id")]).collect()]
    vocabulary = (corpus_tokens(spark, tables_dir).where(F.col("doc_id").isin(best))
                  .where(~F.col("term").isin(terms)).select("term").distinct())
    feedback = (corpus_index(spark, tables_dir, terms=vocabulary)
                .where(F.col("doc_id").isin(best))
                .groupBy("term").agg(F.sum("tfidf").alias("w"))
                .orderBy(search_ops.rank_key("w"), F.col("term"))
                .limit(expand_terms))
    extra = [r["term"] for r in feedback.collect()]
    expanded = terms + extra
    return search_ops.search(corpus_index(spark, tables_dir, terms=expanded), expanded)


# ---------------------------------------------------------------- documents


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_files, n_lines, n_tokens, n_terms`` of every visible document."""
    files, lines = corpus_tables(spark, tables_dir)
    docs = (visible_files(files).groupBy("doc_id")
            .agg(F.count_distinct("path").alias("n_files")))
    corpus = corpus_lines(files, lines)
    line_counts = corpus.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines"))
    term_counts = (doc_word_count(tokenize(corpus)).groupBy("doc_id")
                   .agg(F.sum("n").cast("long").alias("n_tokens"),
                        F.count(F.lit(1)).alias("n_terms")))
    return (docs.join(line_counts, "doc_id", "left").join(term_counts, "doc_id", "left")
            .select("doc_id", "n_files",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
                    F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms")))


def empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that count towards N but yield no token: ``doc_id, n_files, n_lines``."""
    return (document_lengths(spark, tables_dir).where(F.col("n_tokens") == 0)
            .select("doc_id", "n_files", "n_lines"))


def basename_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several files, or folding together by case.

    Returns ``doc_id, n_files, paths, folds`` for names with two or more
    files or with another visible name equal to it after lower-casing.
    """
    files, _ = corpus_tables(spark, tables_dir)
    names = (visible_files(files).groupBy("doc_id")
             .agg(F.count_distinct("path").alias("n_files")))
    folds = (names.groupBy(F.lower("doc_id").alias("folded"))
             .agg(F.count(F.lit(1)).alias("folds")))
    flagged = (names.join(folds, F.lower(names["doc_id"]) == folds["folded"])
               .where((F.col("n_files") >= 2) | (F.col("folds") >= 2))
               .select("doc_id", "n_files", "folds"))
    paths = (visible_files(files).join(flagged.select("doc_id"), "doc_id", "left_semi")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("path")).alias("paths")))
    return flagged.join(paths, "doc_id").select("doc_id", "n_files", "paths", "folds")


def document_vector_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, norm, n_terms``: Euclidean length of each TF-IDF vector."""
    return similarity.vector_norms(corpus_index(spark, tables_dir))


def top_terms_per_document(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-weighted terms of each document: ``doc_id, rank, term, tfidf``."""
    index = corpus_index(spark, tables_dir).select("doc_id", "term", "tfidf")
    ranked = search_ops.top_k(index, k, [F.col("tfidf").desc(), F.col("term")],
                              partition=["doc_id"])
    return ranked.select("doc_id", "rank", "term", "tfidf")


def more_like_this(spark: SparkSession, tables_dir: str, doc_id: str | None = None,
                   k: int = 20) -> DataFrame:
    """Documents ranked by cosine similarity to ``doc_id``: ``rank, doc_id, cosine``.

    The default document is the first (in code-point order) with a term. The
    index is stored once and read for each step, not built again.
    """
    index = cut_lineage(corpus_index(spark, tables_dir).select("term", "doc_id", "tfidf"))
    if doc_id is None:
        first = index.agg(F.min("doc_id").alias("d")).first()
        doc_id = first["d"] if first else None
    if doc_id is None:
        return spark.createDataFrame([], "rank bigint, doc_id string, cosine double")
    return similarity.more_like_this(index, doc_id, k)


def cosine_similarity_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """All document pairs with TF-IDF cosine at least ``threshold``: ``doc_a, doc_b, cosine``."""
    index = corpus_index(spark, tables_dir).select("term", "doc_id", "tfidf")
    return similarity.cosine_pairs_with_copies(index, threshold)


def corpus_ingest_validation(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Validate the raw corpus tables and quarantine unusable lines.

    Groups line rows by (path, line_no) and reports ``unlisted``, ``hidden``,
    ``repeat`` (n = extra copies) and ``null_line`` issues. Writes the issue
    rows and one clean copy of every usable line as separate tables under
    ``output_dir``. Returns ``path, line_no, issue, n``.
    """
    files, lines = corpus_tables(spark, tables_dir)
    root = output_dir or new_job_folder(spark, "corpus_ingest_validation")
    listed = files.select("path").distinct().withColumn("listed", F.lit(True))
    groups = (lines.groupBy("path", "line_no")
              .agg(F.count(F.lit(1)).alias("k"), F.max(F.col("line").isNull()).alias("is_null"))
              .join(listed, "path", "left"))
    name = F.substring_index("path", "/", -1)
    hidden = name.startswith("_") | name.startswith(".")
    issues = F.when(F.col("listed").isNull(),
                    F.array(F.struct(F.lit("unlisted").alias("issue"), F.col("k").alias("n")))) \
        .when(hidden, F.array(F.struct(F.lit("hidden").alias("issue"), F.col("k").alias("n")))) \
        .otherwise(F.filter(F.array(
            F.struct(F.lit("repeat").alias("issue"), (F.col("k") - 1).alias("n")),
            F.struct(F.lit("null_line").alias("issue"),
                     F.when(F.col("is_null"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("n"))),
            lambda s: s["n"] > 0))
    quarantined = (groups.select("path", "line_no", F.explode(issues).alias("i"))
                   .select("path", "line_no", "i.issue", F.col("i.n").cast("long").alias("n")))
    sinks.write_table(quarantined, f"{root}/quarantine")
    clean = corpus_lines(files, lines).where(F.col("text").isNotNull())
    sinks.write_table(clean, f"{root}/clean_lines")
    return spark.read.parquet(f"{root}/quarantine")
