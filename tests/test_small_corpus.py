"""A three-file corpus read from a text folder, with hand-checked weights.

Files: a.txt = "Red fox, red RED hen!\\n2018 fox\\n", b.txt = "the fox's den\\n",
c.txt = "red den b2b fox\\n"; N = 3.
"""

from __future__ import annotations

import math
import os

import pytest

from termweight.functions.text import query_tokens
from termweight.operators import search as search_ops
from termweight.operators.tokens import tokenize
from termweight.operators.weighting import doc_word_count, term_frequency, tfidf
from termweight.sources.corpus import read_text_folder, text_folder_files

FILES = {
    "a.txt": "Red fox, red RED hen!\n2018 fox\n",
    "b.txt": "the fox's den\n",
    "c.txt": "red den b2b fox\n",
}

# term, doc, n, 1 + ln n, 1 + log10 n, df, tfidf (N = 3, integer division)
EXPECTED = [
    ("b2b", "c.txt", 1, 1.0, 1.0, 1, 0.602060),
    ("den", "b.txt", 1, 1.0, 1.0, 2, 0.301030),
    ("den", "c.txt", 1, 1.0, 1.0, 2, 0.301030),
    ("fox", "a.txt", 2, 1.693147, 1.301030, 3, 0.391649),
    ("fox", "b.txt", 1, 1.0, 1.0, 3, 0.301030),
    ("fox", "c.txt", 1, 1.0, 1.0, 3, 0.301030),
    ("hen", "a.txt", 1, 1.0, 1.0, 1, 0.602060),
    ("red", "a.txt", 3, 2.098612, 1.477121, 2, 0.444658),
    ("red", "c.txt", 1, 1.0, 1.0, 2, 0.301030),
    ("s", "b.txt", 1, 1.0, 1.0, 1, 0.602060),
    ("the", "b.txt", 1, 1.0, 1.0, 1, 0.602060),
]


@pytest.fixture()
def corpus_dir(scratch):
    folder = os.path.join(scratch, "corpus")
    os.makedirs(folder)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def _index(spark, corpus_dir):
    corpus = read_text_folder(spark, corpus_dir)
    counts = doc_word_count(tokenize(corpus))
    n_docs = text_folder_files(spark, corpus_dir).select("doc_id").distinct().count()
    return counts, n_docs


def test_counts_tf_and_tfidf(spark, corpus_dir):
    counts, n_docs = _index(spark, corpus_dir)
    assert n_docs == 3
    ln = {(r.term, r.doc_id): r.tf for r in term_frequency(counts, "e").collect()}
    idx = tfidf(term_frequency(counts, "log10"), n_docs).collect()
    got = {(r.term, r.doc_id): r for r in idx}
    assert set(got) == {(t, d) for t, d, *_ in EXPECTED}
    for term, doc, n, tf_e, tf_10, df, w in EXPECTED:
        row = got[(term, doc)]
        assert row.n == n and row.df == df
        assert math.isclose(ln[(term, doc)], tf_e, abs_tol=1e-6)
        assert math.isclose(row.tf, tf_10, abs_tol=1e-6)
        assert math.isclose(row.tfidf, w, abs_tol=1e-6)


@pytest.mark.parametrize("query,expected", [
    ("red hen", {"a.txt": 1.046718, "c.txt": 0.301030}),
    ("HEN, red red!", {"a.txt": 1.046718, "c.txt": 0.301030}),
    ("fox", {"a.txt": 0.391649, "b.txt": 0.301030, "c.txt": 0.301030}),
    ("den zzz", {"b.txt": 0.301030, "c.txt": 0.301030}),
    ("fo", {}),
    ("2018", {}),
    ("", {}),
])
def test_search(spark, corpus_dir, query, expected):
    counts, n_docs = _index(spark, corpus_dir)
    index = tfidf(term_frequency(counts, "log10"), n_docs)
    got = {r.doc_id: r.score for r in
           search_ops.search(index, query_tokens(spark, query)).collect()}
    assert set(got) == set(expected)
    for doc, score in expected.items():
        assert math.isclose(got[doc], score, abs_tol=1e-6)


def test_scores_add_over_disjoint_queries(spark, corpus_dir):
    counts, n_docs = _index(spark, corpus_dir)
    index = tfidf(term_frequency(counts, "log10"), n_docs)

    def scores(q):
        return {r.doc_id: r.score for r in
                search_ops.search(index, query_tokens(spark, q)).collect()}

    both, red, den = scores("red den"), scores("red"), scores("den")
    for doc in set(red) | set(den):
        assert math.isclose(both[doc], red.get(doc, 0.0) + den.get(doc, 0.0), rel_tol=1e-12)
