"""Hashes of the words of a text, and counts of hashes over a collection.

These run inside Arrow batches on the executors. Words are runs without
ASCII white space, with A-Z lower-cased; they are hashed straight from the
UTF-8 bytes, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE = 1 << 20
BLOCK_BITS = 12
# Texts that are copied out of a batch at once.
TEXTS_COPIED = 256

_FOLD = np.arange(1, 257, dtype=np.uint64)
_FOLD[ord("A") + np.arange(26)] = _FOLD[ord("a") + np.arange(26)]
_FOLD[[0x20, *range(0x09, 0x0E)]] = 0
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.multiply.accumulate(np.full(256, _BASE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(32))) * _MIX


def pieces(data: np.ndarray, size: int = PIECE) -> Iterator[np.ndarray]:
    """The bytes of a text in pieces of about ``size``, cut at white space."""
    start = 0
    while len(data) - start > size:
        end = start + size
        while end < len(data):
            blank = np.flatnonzero(_FOLD[data[end:end + size]] == 0)
            if len(blank):
                end += int(blank[0])
                break
            end += size
        yield data[start:end]
        start = min(end, len(data))
    yield data[start:]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order (null: none)."""
    global _POWERS
    found = []
    for piece in pieces(np.frombuffer(text or b"", np.uint8)):
        codes = _FOLD[piece]
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            continue
        while lengths.max() > len(_POWERS):
            _POWERS = np.concatenate([_POWERS, _POWERS * _POWERS[-1]])
        gaps = np.diff(starts, append=len(codes))
        place = np.arange(starts[0], len(codes)) - np.repeat(starts, gaps)
        weights = _POWERS[np.minimum(place, len(_POWERS) - 1)]
        found.append(mix(np.add.reduceat(codes[starts[0]:] * weights, starts - starts[0])))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A shorter text gives its whole word sequence as one; a text without
    words gives nothing.
    """
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    last = len(hashes) - size + 1
    rolled = np.full(last, size, np.uint64)
    for k in range(size):
        rolled = mix(rolled + hashes[k:k + last])
    return np.unique(rolled)


def binary_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column of a batch as UTF-8 bytes."""
    column = batch.column(name)
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def batch_texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """The texts of a batch one by one, with only a few of them copied at a time."""
    for start in range(0, batch.num_rows, TEXTS_COPIED):
        yield from binary_column(batch.slice(start, TEXTS_COPIED), "text")


def bucket_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  bits: int) -> np.ndarray:
    """How often hashes fall into each of ``2**bits`` buckets, over all rows.

    A hash's bucket is its top ``bits`` bits, so the result has a fixed size
    whatever the number of rows. Each task counts its own rows; the tables are
    added up in ranges of buckets on the executors.
    """
    width = 1 << BLOCK_BITS
    schema = "block int, counts binary"

    def emit(tables: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, counts in tables.items():
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array([block], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})

    def buckets(found: list[np.ndarray]) -> np.ndarray:
        places = (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64)
        return np.bincount(places, minlength=1 << bits).astype(np.uint32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(1 << bits, np.uint32), [], 0
        for found in chain.from_iterable(map(hashes, batches)):
            waiting.append(found)
            held += len(found)
            if held >= PIECE:
                total += buckets(waiting)
                waiting, held = [], 0
        if held:
            total += buckets(waiting)
        parts = total.reshape(-1, width)
        yield from emit({k: part for k, part in enumerate(parts) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                table = tables.setdefault(block, np.zeros(width, np.int64))
                table += np.frombuffer(counts, np.dtype(np.uint32))
        yield from emit(tables)

    out = np.zeros((1 << bits) // width * width, np.int64).reshape(-1, width)
    for row in df.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()
