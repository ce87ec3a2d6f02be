"""A synthetic eight-file corpus whose search scores have known values.

Each cell of ``COUNTS`` is how often a word occurs in a file; N = 8. The
expected scores follow from tf = 1 + log10 n and idf = log10(1 + 8 div df):
df = 3 gives log10 3 and df = 2 gives log10 5, which integer division pins
down (real division would give log10(1 + 8/3) for df = 3).
"""

from __future__ import annotations

import math

import pytest

from termweight.functions.text import query_tokens
from termweight.operators import search as search_ops
from termweight.operators.tokens import tokenize
from termweight.operators.weighting import tfidf_index

COUNTS = {
    "cp.html": {"alpha": 1, "beta": 1, "gamma": 2, "delta": 4},
    "lcet10.txt": {"alpha": 37, "beta": 42, "gamma": 44, "delta": 54, "omega": 1},
    "plrabn12.txt": {"alpha": 1, "beta": 1},
    "f0.txt": {"filler": 1}, "f1.txt": {"filler": 1}, "f2.txt": {"filler": 1},
    "f3.txt": {"filler": 1}, "f4.txt": {"filler": 1},
}

GOLDEN = [
    ("alpha beta", {"cp.html": 0.9542425094393249, "lcet10.txt": 2.4769516218371557,
                    "plrabn12.txt": 0.9542425094393249}),
    ("gamma delta", {"cp.html": 2.029172820795612, "lcet10.txt": 3.757555406896782}),
    ("omega", {"lcet10.txt": 0.9542425094393249}),
]


@pytest.fixture(scope="module")
def golden_index(spark):
    rows = []
    for doc, words in COUNTS.items():
        for word, n in words.items():
            rows += [(doc, word)] * n
    corpus = spark.createDataFrame(rows, "doc_id string, text string")
    return tfidf_index(tokenize(corpus), 8)


@pytest.mark.parametrize("query,expected", GOLDEN)
def test_golden_scores(spark, golden_index, query, expected):
    got = {r.doc_id: r.score for r in
           search_ops.search(golden_index, query_tokens(spark, query)).collect()}
    assert set(got) == set(expected)
    for doc, score in expected.items():
        assert math.isclose(got[doc], score, rel_tol=0, abs_tol=1e-12)
