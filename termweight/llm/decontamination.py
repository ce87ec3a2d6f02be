"""Finding passages of benchmark items in documents, with small edits.

Benchmark items are cut into overlapping windows. A document region that
matches a window of w characters with at most e edits keeps at least
w + 1 - q(e + 1) of its q-grams, and their shifts (place in the document minus
place in the window) differ by e at most. So shared q-grams are counted in
overlapping bands of shifts, and only bands that reach this bound are aligned.

Text is compared by its letters and digits: A-Z are lower-cased, runs of other
ASCII characters count as one space. Edits are counted in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.llm.hashing import binary_column
from termweight.llm.prefix_sums import BROADCAST_ROWS
from termweight.session import cut_lineage

Q = 8
WINDOW = 80
# Letters from one window's start to the next.
STEP = 5
MAX_EDITS = 6
LEAST_CHARS = 20
# Benchmark bytes searched for in one pass over the documents.
BLOCK_BYTES = 500_000
PIECE = 1 << 20
FLAG_BITS = 22

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A") + np.arange(26)] = ord("a") + np.arange(26)
_LETTERS[[c for c in range(128) if not chr(c).isalnum()]] = 0


def letters(text: bytes | None) -> np.ndarray:
    """A text's letters and digits as bytes, other ASCII runs as one 0."""
    codes = _LETTERS[np.frombuffer(text or b"", np.uint8)]
    filled = codes != 0
    return codes[filled | np.append(False, filled[:-1])]


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` = 8 bytes from each place on."""
    base = 0x9E3779B97F4A7C15
    power = [np.uint64(pow(base, k, 1 << 64)) for k in (1, 2, 4)]
    one = codes.astype(np.uint64) + np.uint64(1)
    two = one[:-1] + one[1:] * power[0]
    four = two[:-2] + two[2:] * power[1]
    found = (four[:-4] + four[4:] * power[2]) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def edit_distances(patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Fewest edits between each pattern and any part of its region.

    Row i of ``regions`` holds the text from the first possible start on; a
    start or end may shift by as much as regions are longer than patterns.
    """
    width = regions.shape[1] - patterns.shape[1]
    shift = np.arange(width + 1)
    cost = np.zeros((len(patterns), width + 1), np.int32)
    best, ends = np.zeros(len(patterns), np.int32), set(lengths.tolist())
    for i in range(patterns.shape[1]):
        step = cost + (regions[:, i:i + width + 1] != patterns[:, i, None])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - shift, axis=1) + shift
        if i + 1 in ends:
            best = np.where(lengths == i + 1, cost.min(axis=1), best)
    return best


@dataclass
class PassageIndex:
    """The q-grams of benchmark windows, searchable by hash."""

    items: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    flags: np.ndarray

    @staticmethod
    def build(texts: list[bytes]) -> PassageIndex:
        items, windows = [], []
        for item, text in enumerate(texts):
            codes = np.trim_zeros(letters(text))
            if len(codes) >= LEAST_CHARS:
                last = max(0, len(codes) - WINDOW)
                for start in sorted({*range(0, last, STEP), last}):
                    items.append(item)
                    windows.append(codes[start:start + WINDOW])
        grams = [qgrams(w) for w in windows]
        flat = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        padded = np.zeros((len(windows), WINDOW), np.uint8)
        for row, w in zip(padded, windows):
            row[:len(w)] = w
        flags = np.zeros(1 << FLAG_BITS, bool)
        flags[(flat >> np.uint64(64 - FLAG_BITS)).astype(np.int64)] = True
        sizes = [len(g) for g in grams]
        places = np.concatenate([np.arange(n) for n in sizes]) if sizes else np.empty(0, np.int64)
        return PassageIndex(np.array(items, np.int64), padded, np.array([len(w) for w in windows], np.int64),
                            flat[order], np.repeat(np.arange(len(sizes)), sizes)[order], places[order], flags)

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Windows found in a text of up to ``PIECE`` letters: ``(window, edits)``."""
        if len(codes) < Q or not len(self.items):
            return
        grams = qgrams(codes)
        known = self.flags.take((grams >> np.uint64(64 - FLAG_BITS)).view(np.int64))
        edits = np.minimum(MAX_EDITS, self.lengths * MAX_EDITS // WINDOW)
        needed = self.lengths + 1 - Q * (edits + 1)
        at = np.flatnonzero(known)
        reach, fewest = WINDOW - Q + 1 + MAX_EDITS, int(needed.min())
        total = np.cumsum(known, dtype=np.int32)
        dense = at[total.take(at + reach - 1, mode="clip") - total[at] + 1 >= fewest]
        if not len(dense):
            return
        before = np.searchsorted(dense, at, "right") - 1
        at = at[(before >= 0) & (at - dense[before] < reach)]
        low = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - low
        hits = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        if not len(hits):
            return
        owner, shift = self.owners[hits], np.repeat(at, count) - self.places[hits]
        band = shift // (MAX_EDITS + 1) + 2 + WINDOW
        bands = len(codes) // (MAX_EDITS + 1) + 4 + WINDOW
        keys, found = np.unique(np.concatenate([owner * bands + band, owner * bands + band - 1]), return_counts=True)
        keys = keys[found >= needed[keys // bands]]
        padded = np.concatenate([np.full(2 * WINDOW, 255, np.uint8), codes, np.full(3 * WINDOW, 255, np.uint8)])
        for some in np.array_split(keys, -(-len(keys) // 4096)) if len(keys) else ():
            owner = some // bands
            start = (some % bands - 2 - WINDOW) * (MAX_EDITS + 1) - MAX_EDITS + 2 * WINDOW
            span = WINDOW + 4 * MAX_EDITS + 2
            regions = padded[np.clip(start, 0, len(padded) - span)[:, None] + np.arange(span)]
            distance = edit_distances(self.windows[owner], self.lengths[owner], regions)
            good = distance <= edits[owner]
            yield from zip(owner[good].tolist(), distance[good].tolist())

    def passages(self, text: bytes | None) -> list[tuple[int, int, int]]:
        """Items found in a whole text: ``(place in the list, windows found, fewest edits)``."""
        codes = letters(text)
        best: dict[int, int] = {}
        for start in range(0, max(1, len(codes)), PIECE):
            for window, edits in self.search(codes[start:start + PIECE + 2 * WINDOW]):
                best[window] = min(edits, best.get(window, edits))
        found: dict[int, list[int]] = {}
        for window, edits in best.items():
            found.setdefault(int(self.items[window]), []).append(edits)
        return [(item, len(edits), min(edits)) for item, edits in sorted(found.items())]


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The distinct items, in lists of about ``BLOCK_BYTES`` bytes."""
    rows = cut_lineage(benchmark.where("text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.encode("text", "UTF-8").alias("text")).distinct()
        .withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(1024))))
    sizes = rows.groupBy("part").agg(F.sum(F.octet_length("text")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part"))
    parts: dict[int, list[int]] = {}
    for row in sizes.select("part", F.floor(before / BLOCK_BYTES).alias("block")).collect():
        parts.setdefault(row["block"], []).append(row["part"])
    for chosen in parts.values():
        yield [(r["item_id"], bytes(r["text"])) for r in rows.where(F.col("part").isin(chosen)).toLocalIterator()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of benchmark items.

    One row for each document and item: ``doc_id, item_id, n_windows`` (how
    many of the item's windows were found) and ``edits`` (in the closest).
    A window of 80 characters is found with up to 6 edits, and one starts every 5
    characters, so excerpts are found wherever in an item they start; a shorter
    item is one window with as many edits in proportion. Items under 20 characters, null
    ones among them, are no evidence and are not searched for.

    The benchmark is the smaller side: it is read in blocks of about 0.5 MB, each
    of which is searched for in one pass over the documents. Null and empty
    texts hold nothing. Repeated documents give repeated rows.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id bigint, item_id bigint, n_windows bigint, edits bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for rows in _benchmark_blocks(benchmark):
        index = context.broadcast(([r[0] for r in rows], vars(PassageIndex.build([r[1] for r in rows]))))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            items, arrays = index.value
            passages = PassageIndex(**arrays)
            for batch in batches:
                hits = [(doc_id.as_py(), items[item], *found)
                        for doc_id, text in zip(batch.column("doc_id"), binary_column(batch, "text"))
                        for item, *found in passages.passages(text)]
                columns = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["doc_id", "item_id", "n_windows", "edits"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not in ``ids``, a table whose size is checked first."""
    gone = cut_lineage(ids.select(F.col("doc_id").alias("_gone")).distinct())
    small = gone.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(gone) if small else gone,
                     F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no passage of any benchmark item, unchanged."""
    return without(docs, benchmark_passages(docs, benchmark))
