"""A quality classifier: boosted trees over statistics of a text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.llm.hashing import binary_column

# Labelled documents the trees are fitted on, at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_LEAF = 60, 4, 64, 0.2, 20
THRESHOLD = 0.7

_UPPER, _LOWER, _DIGIT = (bytes(range(a, b + 1)) for a, b in ((65, 90), (97, 122), (48, 57)))
_SPACE = b" \t\r\n\x0b\x0c"
_PLAIN = _UPPER + _LOWER + _DIGIT + _SPACE + bytes(range(128, 256))


def statistics(text: bytes | None) -> list[float]:
    """Length, character classes, word lengths and repetition of a whole text."""
    text = text or b""
    size = max(1, len(text))
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    count, counts = max(1, len(words)), Counter(words)
    marks = len(text.translate(None, _PLAIN))
    share = [1 - len(text.translate(None, c)) / size for c in (_UPPER, _LOWER, _DIGIT, _SPACE)]
    pairs = len(set(zip(words, words[1:])))
    return [np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(lines)), *share, marks / size,
            len(re.findall(rb"[^\w\s\x80-\xff]{2,}", text)) / count,
            sum(map(len, words)) / count, max(map(len, counts), default=0),
            len(counts) / count, pairs / count, max(counts.values(), default=0) / count,
            len(set(lines)) / max(1, len(lines)), count / max(1, len(lines)), text.count(b"<") / count,
            (text.count(b".") + text.count(b",")) / count]


@dataclass
class BoostedTrees:
    """Full binary trees as arrays: node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1; all rows walk down a tree together."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Gradient boosting for the logistic loss, on histograms of binned features."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    inner, width = 2 ** DEPTH - 1, rows.shape[1]
    if not len(rows):
        return BoostedTrees(*np.zeros((2, 0, inner)), np.zeros((0, inner + 1)), start)
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    flat = binned + np.arange(width) * BINS
    total, trees = np.full(len(rows), start), []
    for _ in range(TREES):
        guess = 1 / (1 + np.exp(-total))
        slope, bend = labels - guess, guess * (1 - guess)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            if len(here) >= 2 * LEAST_LEAF:
                cells = flat[here].ravel()
                sums = [np.bincount(cells, np.repeat(v, width), width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for v in (slope[here], bend[here], np.ones(len(here)))]
                (g, h, n), (gs, hs, ns) = sums, [s[:, -1:] for s in sums]
                gain = g ** 2 / (h + 1) + (gs - g) ** 2 / (hs - h + 1) - gs ** 2 / (hs + 1)
                gain[(n < LEAST_LEAF) | (ns - n < LEAST_LEAF)] = 0
                best, cut = np.unravel_index(gain[:, :-1].argmax(), (width, BINS - 1))
                if gain[best, cut] > 1e-6:
                    feature[at], limit[at] = best, edges[cut, best]
            node[here] = 2 * at + 1 + (rows[here, feature[at]] > limit[at])
        last = node - inner
        leaf = RATE * np.bincount(last, slope, inner + 1) / (np.bincount(last, bend, inner + 1) + 1)
        total += leaf[last]
        trees.append((feature, limit, leaf))
    return BoostedTrees(*map(np.array, zip(*trees)), start)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of up to ``TRAINING_ROWS`` documents, picked by a hash of their id."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text) for text in binary_column(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["quality", "x"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
             .mapInArrow(measure, "quality int, x array<double>").collect())
    width = len(statistics(b""))
    return (np.array([r["x"] for r in found], float).reshape(-1, width),
            np.array([r["quality"] for r in found], float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of each document: ``doc_id, held_out, score, predicted``.

    ``labels(doc_id, quality)`` teach what quality is; only the text is looked
    at. ``score`` is the probability of label 1 and ``predicted`` is 1 from 0.7
    on. Labels of held-out documents are never used, so they can measure the
    classifier. Null texts count as empty and get a score, too. Without any
    labels every score is 0.5. Repeated rows give repeated rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(vars(fit_trees(*training_rows(docs, labels))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = BoostedTrees(**model.value)
        for batch in batches:
            rows = np.array([statistics(t) for t in binary_column(batch, "text")], float)
            found = trees.scores(rows) if len(rows) else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())],
                                             names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id bigint, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
