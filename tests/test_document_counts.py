"""Counting terms where the lines of a document meet, and which rows are shuffled for it."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from termweight.operators.tokens import tokenize
from termweight.operators.weighting import doc_word_count
from termweight.plans import corpus_jobs
from termweight.sources import corpus
from termweight.sources.stored import read_weight_folder


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, scratch) -> str:
    """A made-up corpus with copies of lines, a shared name, and files that are hidden or not listed."""
    texts = {"/c/a/x": ["ant bee", "bee"], "/c/b/x": ["ant"], "/c/a/y": ["cow " * 50, None], "/c/a/_z": ["dog"], "/c/a/lost": ["elk"]}
    spark.createDataFrame([(k, path) for k, path in enumerate(texts) if path != "/c/a/lost"], "file_id long, path string") \
        .write.parquet(f"{scratch}/corpus_files.parquet")
    rows = [(path, k, line) for path, lines in texts.items() for k, line in enumerate(lines, 1)]
    spark.createDataFrame(rows + rows[:3], "path string, line_no long, line string").write.parquet(f"{scratch}/corpus_lines.parquet")
    spark.createDataFrame([], "update_id long, path string, op string, updated_at timestamp, received_at timestamp, lines array<string>") \
        .write.parquet(f"{scratch}/file_updates.parquet")
    return scratch


@pytest.mark.parametrize("large", [0, 20, 1 << 24])
def test_counts_do_not_depend_on_which_documents_are_large(spark, tables, monkeypatch, large):
    monkeypatch.setattr(corpus, "LARGE_DOCUMENT", large)
    got = Counter({(r.term, r.doc_id): r.n for r in corpus_jobs.corpus_counts(spark, tables).collect()})
    assert got == {("ant", "x"): 2, ("bee", "x"): 2, ("cow", "y"): 50}


def test_counts_are_made_where_the_lines_of_a_document_meet(spark, tables, monkeypatch):
    monkeypatch.setattr(corpus, "LEAST_TEXT", 8)
    together, _ = corpus.corpus_by_document(*corpus_jobs.corpus_tables(spark, tables))
    plan = _plan(doc_word_count(tokenize(together)))
    assert "hashpartitioning(doc_id" in plan and "hashpartitioning(term" not in plan


def test_stored_lines_of_other_terms_are_not_parsed(spark, scratch):
    spark.createDataFrame([("ant#####A.txt\t1.5",), (" Ant#####b\t2",), ("bee#####ant\t1",)], "value string").write.text(scratch + "/lines")
    found = read_weight_folder(spark, scratch + "/lines", terms=["ant"])
    assert sorted((r.term, r.doc_id, r.value) for r in found.collect()) == [("ant", "a.txt", 1.5), ("ant", "b", 2.0)]
    assert "Contains(lower(value" in _plan(found) or "contains(lower(value" in _plan(found).lower()


def test_index_lines_are_in_key_order(spark, tables):
    index = corpus_jobs.tfidf_index_job(spark, tables, output_dir=f"{tables}/build")
    keys = [f"{r.term}#####{r.doc_id}" for r in index.orderBy("term", "doc_id").collect()]
    for name in ("tf", "index"):
        stored = spark.read.text(f"{tables}/build/{name}").coalesce(1).selectExpr("value", "_metadata.file_path as file")
        assert [r.value.split("\t")[0] for r in sorted(stored.collect(), key=lambda r: r.file)] == keys
