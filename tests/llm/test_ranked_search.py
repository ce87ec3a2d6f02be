"""Ranked search against its SQL, and its tiles against plain sums."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from termweight.llm import jobs
from termweight.llm.ranked_search import EXACT, IMPACT, RANKED_ITEMS_SQL, rank_documents, text_terms, weight_tiles
from tests.compare import diff, duckdb_for
from tests.llm.rows import documents, odd_documents, prose

ITEMS = "item_id bigint, text string"


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_ranking_equals_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb_for(folder)
    con.execute(f"CREATE VIEW benchmark AS SELECT * FROM read_parquet('{os.path.join(folder, 'benchmark.parquet')}')")
    assert diff(jobs.ranked_items(spark, folder).collect(), con.execute(RANKED_ITEMS_SQL).fetchall()) == []


def test_equal_scores_stand_by_id(spark):
    texts = [prose(1)] * 60 + [prose(2), None, ""]
    docs = documents(spark, texts).repartition(7)
    items = spark.createDataFrame([(1, prose(1, 20)), (2, prose(1, 3)), (None, "?!"), (3, "unheard"), (4, None)], ITEMS)
    found = sorted(tuple(r) for r in rank_documents(docs, items).collect())
    assert [(r[0], r[1], r[2]) for r in found] == [(item, k + 1, k) for item in (1, 2) for k in range(20)]


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, prose(5, 9)), (1, prose(7, 9))], ITEMS)
    found = {(r.rank, r.doc_id) for r in rank_documents(docs, items, top=2).collect()}
    # The first item's text stands twice under id 5; the other's has no id, and document 4 holds it too.
    assert found == {(1, 5), (2, 5), (1, None), (2, 4)}
    assert rank_documents(docs.limit(0), items).collect() == [] == rank_documents(docs, items.limit(0)).collect()


def test_terms_of_long_and_odd_texts():
    text = "Ab-c_D9 é\x00İ " + "x1. " * 700_000
    found = [t.decode() for piece in text_terms(text.encode()) for t in piece]
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert found == re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def test_weight_tiles_keep_sums_exact():
    weights = np.random.default_rng(1).integers(0, 1 << 34, (40, 3))
    tiles = weight_tiles(weights, width=7)
    total = np.zeros_like(weights)
    for places, part in tiles:
        assert len(places) <= 7 and (part.sum(axis=0) * IMPACT < EXACT).all()
        np.add.at(total, places, part.astype(np.int64))
    assert (total == weights).all()
