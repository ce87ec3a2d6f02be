"""Removing passages that stand elsewhere in the collection.

A passage is a run of whole lines or a run of words, wherever in a line it
starts and ends. Two equal runs of words share the smallest hash of the shorter
runs in them. So these smallest hashes are counted first, and only runs of words
whose smallest hash stands in several places are compared as a whole.

Windows that overlap an equal window before them take only what follows it, so
the first occurrence stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.llm.hashing import TEXTS_COPIED, batch_texts, mix, pieces
from termweight.session import TemporaryTables, cut_lineage

WINDOW_LINES = 3
WINDOW_WORDS = 50
# Words of the shorter runs.
PART_WORDS = 16
# Bytes of a text that are hashed at once.
HASHED_BYTES = 1 << 16
# Hashes of runs that a task holds before it hands them on.
HELD_RUNS = 1 << 18
# Bits of a table of hashes: at least 64 for each hash, within these powers of two.
TABLE_BITS = (15, 30)

_WORD = re.compile(rb"\S+")
# White space as 0, A-Z as a-z; powers of an odd number and of its inverse modulo 2**64.
_CODES = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
_CODES[[0x20, *range(0x09, 0x0E)]] = 0
_BASE = 0x9E3779B97F4A7C15
_POWERS = _INVERSES = np.ones(1, np.uint64)


def line_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Every run of ``lines`` consecutive lines: ``_id, _text_hash, start, end, h1, h2``.

    Blank lines and spaces around a line don't count; ``start`` and ``end``
    are positions among all lines. Windows are compared by 128 hash bits.
    """
    filled = F.filter(
        F.transform(F.split("text", "\n", -1),
                    lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))),
        lambda x: x["line"] != "")
    spans = F.transform(
        F.sequence(F.lit(lines), F.size("filled")),
        lambda last: F.struct(
            F.get("filled", last - lines)["at"].alias("start"),
            F.get("filled", last - 1)["at"].alias("end"),
            *[F.xxhash64(F.lit(seed), *[F.get("filled", last - lines + k)["line"]
                                        for k in range(lines)]).alias(name)
              for seed, name in ((1, "h1"), (2, "h2"))]))
    return (docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash"),
                        filled.alias("filled"))
            .select("_id", "_text_hash",
                    F.explode(F.when(F.size("filled") >= lines, spans)).alias("w"))
            .select("_id", "_text_hash", "w.*"))


def _word_hashes(text: bytes | None) -> np.ndarray:
    """A hash of each word of a text, in order (null: none); A-Z count as a-z."""
    global _POWERS, _INVERSES
    if len(_POWERS) == 1:
        # Made once in each task, so that they don't travel with it.
        _POWERS, _INVERSES = (np.multiply.accumulate(np.full(2 * HASHED_BYTES, base, np.uint64))
                              for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    found = [np.empty(0, np.uint64)]
    for piece in pieces(np.frombuffer(text or b"", np.uint8), HASHED_BYTES):
        codes = _CODES[piece]
        filled = codes != 0
        first = np.flatnonzero(filled & ~np.append(False, filled[:-1])) if len(piece) else []
        if len(first):
            # In a piece with a very long word the powers start over.
            powers = np.resize(_POWERS, len(codes)) if len(codes) > len(_POWERS) else _POWERS[:len(codes)]
            found.append(mix(np.add.reduceat(codes * powers, first) * _INVERSES[first % len(_INVERSES)]))
    return np.concatenate(found)


def _runs(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of the ``length`` values from each place on."""
    found, size = words + np.uint64(seed), 1
    while size < length:
        step = min(size, length - size)
        found = mix(found[:-step] * np.uint64(0x9E3779B97F4A7C15) + found[step:])
        size += step
    return found


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of the ``length`` values from each place on."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _part_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's short runs, and the smallest in each run of ``WINDOW_WORDS``."""
    parts = _runs(words, PART_WORDS, 1)
    return parts, _smallest(parts, WINDOW_WORDS - PART_WORDS + 1)


def hash_table(hashes: DataFrame) -> np.ndarray:
    """A column ``h`` of hashes as bits, set by the top bits of each hash.

    The table grows with the number of hashes up to 128 MB. It may also show
    hashes that aren't there, so it only serves to leave out rows early.
    """
    hashes = cut_lineage(hashes.select("h"))
    low, high = TABLE_BITS
    bits = min(max((64 * hashes.count()).bit_length(), low), high)
    place = F.shiftrightunsigned("h", 64 - bits) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    table = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in rows.toLocalIterator():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a table shows."""
    bit = (hashes >> np.uint64(64 - (8 * len(table)).bit_length() + 1)).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _listed(hashes: DataFrame, column: Column) -> Column:
    """A condition that holds for all rows whose hash is in ``hashes``, and for few others."""
    shared = hashes.sparkSession.sparkContext.broadcast(hash_table(hashes))

    def look(found: pa.Array) -> pa.Array:
        return pa.array(in_table(shared.value, found.to_numpy(zero_copy_only=False).view(np.uint64)))

    return F.arrow_udf(look, "boolean")(column)


def repeated_parts(docs: DataFrame) -> DataFrame:
    """Hashes ``h`` of short runs that stand in several places."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch_texts(batch):
                words = _word_hashes(text)
                if len(words) >= WINDOW_WORDS:
                    parts, least = _part_hashes(words)
                    # A short run counts if it is the smallest of any run around it.
                    reach = WINDOW_WORDS - PART_WORDS
                    around = ~_smallest(~np.pad(least, reach), reach + 1)
                    found.append(parts[parts == around])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["h"])

    return (docs.select("text").mapInArrow(emit, "h bigint").groupBy("h").agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("h"))


def _overlap(runs: np.ndarray, least: np.ndarray) -> np.ndarray:
    """How many words each run shares with the first equal run of its text, where they overlap.

    ``least`` has the smallest hashes of the text's stretches. Equal runs have equal ones.
    """
    if len(np.unique(least)) == len(least):
        return np.zeros(len(runs), np.int64)
    _, first, same = np.unique(runs, return_index=True, return_inverse=True)
    ahead = np.arange(len(runs)) - first[same]
    return np.where(ahead > 0, np.maximum(WINDOW_WORDS - ahead, 0), 0)


def word_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of runs of ``WINDOW_WORDS`` words that may stand elsewhere.

    Returns ``_id, _text_hash, start, skip, h1, h2, runs``. Neighbouring runs whose
    smallest hash (``h1``) is at the same place are one stretch; ``h2`` is the
    hash of the stretch, ``runs`` has those of its runs. All runs that do stand
    elsewhere are among them. ``start`` is a position among the text's words;
    ``skip`` words from there on belong to an equal run before. Upper and lower
    case A-Z are equal.
    """
    shared = docs.sparkSession.sparkContext.broadcast(hash_table(repeated_parts(docs)))
    rows = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash"), "text")

    def stretches(text: bytes | None) -> tuple[np.ndarray, ...] | None:
        words = _word_hashes(text)
        if len(words) < WINDOW_WORDS:
            return None
        parts, least = _part_hashes(words)
        moved = np.append(True, (least[1:] != least[:-1]) | (parts[:len(least) - 1] == least[:-1]))
        if not in_table(shared.value, least[moved]).any():
            return None
        runs = _runs(words, WINDOW_WORDS, 2)
        skip = _overlap(runs, least[moved])
        moved[1:] |= skip[1:] != skip[:-1]
        first = np.flatnonzero(moved)
        size = np.diff(first, append=len(least))
        place = (np.arange(len(runs)) - np.repeat(first, size)).astype(np.uint64)
        whole = np.add.reduceat(mix(runs + place * np.uint64(0x9E3779B97F4A7C15)), first)
        chosen = in_table(shared.value, least[first])
        first = first[chosen]
        return first, skip[first], size[chosen], least[first], whole[chosen], runs[np.repeat(chosen, size)]

    def table(batch: pa.RecordBatch, texts: list[int], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        same = pa.array(np.repeat(texts, [len(f[0]) for f in found]))
        first, skip, size, least, whole, runs = map(np.concatenate, zip(*found))
        offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("_id").take(same), batch.column("_text_hash").take(same),
             pa.array(first.astype(np.int32)), pa.array(skip.astype(np.int32)),
             pa.array(least.view(np.int64)), pa.array(whole.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(runs.view(np.int64)))],
            names=["_id", "_text_hash", "start", "skip", "h1", "h2", "runs"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, held = [], [], 0
            for k, text in enumerate(batch_texts(batch)):
                stretch = stretches(text)
                if stretch:
                    texts.append(k)
                    found.append(stretch)
                    held += len(stretch[-1])
                if held > HELD_RUNS:
                    yield table(batch, texts, found)
                    texts, found, held = [], [], 0
            if found:
                yield table(batch, texts, found)

    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(emit, f"_id {kind}, _text_hash bigint, start int, skip int, h1 bigint, h2 bigint, "
                                 "runs array<bigint>")


def _repeated_runs(stretches: DataFrame) -> DataFrame:
    """Which runs of different stretches repeat an earlier one: ``_id, _text_hash, start, end``.

    The stretches are numbered in order, so that a number stands for a run's place.
    """
    numbered = cut_lineage(stretches.orderBy("_id", "_text_hash", "start")
                           .withColumn("no", F.monotonically_increasing_id()))
    runs = (numbered.select("no", "h1", F.posexplode("runs").alias("at", "h2"))
            .select("h1", "h2", (F.col("no") * 64 + F.col("at")).alias("place")))
    repeated = cut_lineage(runs.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
                           .where("n > 1").drop("n"))
    later = (runs.join(repeated, ["h1", "h2"]).where("place > first")
             .groupBy(F.expr("place div 64").alias("no")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")))
    # Neighbouring runs are one span, from a bit without a lower neighbour to one without a higher.
    spans = F.expr("""zip_with(
        filter(sequence(0, 63), k -> getbit(bits & ~shiftleft(bits, 1), k) = 1),
        filter(sequence(0, 63), k -> getbit(bits & ~shiftrightunsigned(bits, 1), k) = 1),
        (a, b) -> struct(a as first, b as last))""")
    return (numbered.drop("runs").join(later, "no").withColumn("span", F.explode(spans))
            .select("_id", "_text_hash", (F.col("start") + F.col("span.first") + F.col("skip")).alias("start"),
                    (F.col("start") + F.col("span.last") + WINDOW_WORDS - 1).alias("end")))


def repeated_word_spans(docs: DataFrame) -> DataFrame:
    """Runs of words that repeat an earlier one: ``_id, _text_hash, start, end``.

    Of equal stretches all but the first repeat it as a whole. Single runs are
    compared only between different stretches with the same smallest hash.
    """
    stretches = cut_lineage(word_stretches(docs))
    place = F.struct("_id", "_text_hash", "start")
    kinds = cut_lineage(stretches.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")))
    later = (stretches.withColumn("size", F.size("runs")).drop("runs")
             .join(kinds.where("n > 1").drop("n"), ["h1", "h2"]).where(place != F.col("first"))
             .select("_id", "_text_hash", (F.col("start") + F.col("skip")).alias("start"),
                     (F.col("start") + F.col("size") + WINDOW_WORDS - 2).alias("end")))
    shared = kinds.groupBy("h1").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h1")
    differing = kinds.join(shared, "h1", "left_semi").select(F.xxhash64("first").alias("h"))
    return later.unionByName(_repeated_runs(stretches.where(_listed(differing, F.xxhash64(place)))))


def repeated_line_spans(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Windows of lines that repeat an earlier one: ``_id, _text_hash, start, end``.

    The first of equal windows, by document id and position, is not listed.
    """
    windows = cut_lineage(line_windows(docs, lines))
    place = F.struct("_id", "_text_hash", "start", "end")
    repeated = cut_lineage(windows.groupBy("h1", "h2")
                           .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
                           .where("n > 1").drop("n"))
    same_text = F.struct("_id", "_text_hash") == F.struct("first._id", "first._text_hash")
    return (windows.join(repeated, ["h1", "h2"]).where(place != F.col("first"))
            .select("_id", "_text_hash",
                    F.when(same_text, F.greatest("start", F.col("first.end") + 1)).otherwise(F.col("start")).alias("start"),
                    "end"))


def without_spans(text: bytes, lines: list[dict], words: list[dict]) -> tuple[bytes, int]:
    """A text without spans of its lines and of its words, and how many lines are gone.

    A line goes when none of its words is left, and blank lines go with the
    words around them. Other white space stays as it is beside words that stay.
    """
    all_lines = text.split(b"\n")
    gone = np.zeros(len(all_lines), bool)
    for span in lines:
        gone[span["start"]:span["end"] + 1] = True
    total = len(text.split()) if words else 0
    cut = np.zeros(total + 1, bool)
    for span in words:
        cut[span["start"]:span["end"] + 1] = True
    if words and cut[:total].all():
        return b"", len(all_lines)
    kept, first = [], 0
    for k, line in enumerate(all_lines):
        size = len(line.split()) if words else 0
        inside = cut[first:first + size]
        if gone[k] or not words:
            pass
        elif not size:
            gone[k] = first > 0 and cut[first - 1] and cut[first]
        elif inside.all():
            gone[k] = True
        elif inside.any():
            found = [m.span() for m in _WORD.finditer(line)]
            left = np.flatnonzero(~inside)
            pieces = [line[:found[0][0]]] if left[0] == 0 else []
            for n, at in enumerate(left):
                if n:
                    pieces.append(line[found[at - 1][1]:found[at][0]])
                pieces.append(line[slice(*found[at])])
            line = b"".join(pieces) + (line[found[-1][1]:] if not inside[-1] else b"")
        first += size
        if not gone[k]:
            kept.append(line)
    return b"\n".join(kept), int(gone.sum())


def _cut(text: pa.Array, lines: pa.Array, words: pa.Array) -> pa.Array:
    binary = pa.large_binary() if pa.types.is_large_string(text.type) else pa.binary()
    parts = [pa.array([], pa.struct([("text", pa.string()), ("gone", pa.int64())]))]
    for start in range(0, len(text), TEXTS_COPIED):
        some = [column.slice(start, TEXTS_COPIED) for column in (text.cast(binary), lines, words)]
        rows = [(None, 0) if t is None else without_spans(t, a.as_py() or [], b.as_py() or [])
                for t, a, b in zip(some[0].to_pylist(), *some[1:])]
        parts.append(pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()).cast(pa.string()), pa.array([r[1] for r in rows], pa.int64())],
            names=["text", "gone"]))
    return pa.concat_arrays(parts)


def remove_repeated_passages(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Documents without the later occurrences of passages of ``lines`` lines or 50 words.

    Repeated windows may overlap; the lines and words they cover are removed
    together, so a long passage goes as a whole, also where it starts or ends
    within a line. The first occurrence (smallest doc_id, then position)
    stays, also where later ones overlap it: of nine equal lines, three are left.
    Adds ``n_lines`` and ``n_removed`` (lines of which nothing is left),
    replacing columns of these names; other columns pass through.

    Documents with fewer filled lines than ``lines`` and fewer than 50 words,
    null texts among them, stay as they are. Rows that repeat both id and text
    are one document and keep the same text. A document can lose all its lines;
    its text is then empty. An empty table gives an empty result.
    """
    span = F.struct("start", "end")
    with TemporaryTables(docs.sparkSession) as tables:
        spans = (repeated_line_spans(docs, lines).withColumn("by_word", F.lit(False))
                 .unionByName(repeated_word_spans(docs).withColumn("by_word", F.lit(True))))
        covered = tables.keep(spans.groupBy("_id", "_text_hash")
                              .agg(F.collect_list(F.when(~F.col("by_word"), span)).alias("line_spans"),
                                   F.collect_list(F.when(F.col("by_word"), span)).alias("word_spans")))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text",
                       F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash"))
    place = F.xxhash64("_id", "_text_hash")
    # Only texts that may change are shuffled.
    rows = rows.withColumn("touched", _listed(covered.select(place.alias("h")), place))
    cut = F.arrow_udf(_cut, "text string, gone bigint")("text", "line_spans", "word_spans")
    same = (F.col("_id").eqNullSafe(F.col("covered_id"))) & (F.col("_text_hash") == F.col("covered_hash"))
    changed = (rows.where("touched").join(covered.withColumnsRenamed({"_id": "covered_id", "_text_hash": "covered_hash"}),
                                          same, "left").withColumn("cut", cut))
    kept = [F.col(f"row.`{c}`").alias(c) for c in others]
    size = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).cast("long").alias("n_lines")
    return (changed.select(*kept, F.col("cut.text").alias("text"), size, F.col("cut.gone").alias("n_removed"))
            .unionByName(rows.where("not touched").select(*kept, "text", size, F.lit(0).cast("long").alias("n_removed"))))
