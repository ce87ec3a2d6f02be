"""Tasks look at large batches and long texts in small parts. The texts are made up."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from termweight.llm.hashing import batch_texts
from termweight.llm.language import grams


def test_languages_are_told_in_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 2000] * 3000 + ["long words " * 300_000]})
    tracemalloc.start()
    try:
        n = sum(len(found) for text in batch_texts(batch.slice(0, 3000)) for found in grams(text))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 3000 * 9997 and peak < 8_000_000
    assert max(len(found) for found in grams(batch.column("text")[3000].as_py().encode())) <= 1 << 16
