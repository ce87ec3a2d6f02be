"""Error bounds of the sketch-based statistics, checked against exact values."""

from __future__ import annotations

import math
from termweight.plans.corpus_jobs import corpus_counts, corpus_tables, document_lengths


def test_heavy_hitters_split_over_many_tasks(spark):
    # Made-up token rows: one hot term and many rare ones, spread over 16 tasks.
    rows = [("d", "hot")] * 3000 + [("d", f"w{i}") for i in range(20000)]
    tokens = spark.createDataFrame(rows, "doc_id string, term string").repartition(16)
    from termweight.operators.sketches import heavy_hitters
    got = {r.term: r.cf_est for r in heavy_hitters(tokens).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.0001 * 23000
