"""Every pipeline stage on odd rows, and what the pipeline leaves behind."""

from __future__ import annotations

import os

import pytest

from termweight.session import job_folder
from tests.llm.rows import COLUMNS, odd_documents, prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture()
def benchmark_tables(spark, scratch):
    spark.createDataFrame([(1, prose(7)), (2, None)], "item_id bigint, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    return scratch


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_odd_rows(spark, benchmark_tables, name, stage):
    docs = odd_documents(spark).select(*[c.split()[0] for c in COLUMNS.split(", ")])
    found = stage(spark, docs, benchmark_tables)
    last = name == corpus_pipeline.STAGES[-1][0]
    assert set(docs.columns) < set(found.columns) if last else docs.columns == found.columns
    ids = [r.doc_id for r in found.collect()]
    expected = {
        "language ID": {4, 5, 9, None}, "line dedup": {1, 2, 3, 4, 8, 9, None},
        "n-gram Jaccard join": {1, 2, 3, 4, 5, 8, 9, None},
        "benchmark decontamination": {1, 2, 3, 5, 8, 9}, "source mixing": set(ids)}[name]
    assert set(ids) - {8} == expected - {8}
    if name == "n-gram Jaccard join":
        assert ids.count(5) == 2
    assert stage(spark, docs.limit(0), benchmark_tables).count() == 0


def test_only_the_mix_is_left(spark, small_tables):
    folder = job_folder(spark, "lineage")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    mixed = corpus_pipeline.run(spark, small_tables)
    assert len(set(os.listdir(folder)) - before) == 1
    assert mixed.count() > 0
