"""Document fingerprints from terms of middling rarity (I-Match).

Terms that stand in very many or very few documents say little about what a
text shares with others. The rest are sorted, reduced to several random
lexicons, and what each lexicon keeps is hashed as a whole. One lexicon keeps
all terms, the others between an eighth and a 1024th of them, so that some of
their hashes survive an edit in short and in long texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.hashing import binary_column, bucket_counts, mix, word_hashes

TERM_BITS = 20
IDF_BAND = (1.5, 9.0)
# Each lexicon keeps one in 2**rate terms.
_RATES = np.concatenate([[0], np.repeat(np.arange(3, 11), 6)])
_SEEDS = mix(np.arange(1, len(_RATES) + 1, dtype=np.uint64))

MOST_BUCKETS = 4096
BUCKET_ROWS = 5000


def band_flags(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """Which hash buckets of terms have an inverse document frequency in the band.

    Counted over all documents. The table has 2**20 buckets however large the
    vocabulary is; terms that share a bucket share its frequency.
    """
    def terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.unique(word_hashes(text)) for text in binary_column(batch, "text"))

    found = bucket_counts(docs.select("text"), terms, TERM_BITS)
    total = max(1, docs.count())
    return (found >= total * math.exp(-band[1])) & (found <= total * math.exp(-band[0]))


def fingerprint(text: bytes, flags: np.ndarray) -> np.ndarray:
    """One 32-bit hash for each lexicon (0: it keeps no term of the text).

    A text without terms in the band is judged by all its terms.
    """
    terms = np.unique(word_hashes(text))
    inside = terms[flags[(terms >> np.uint64(64 - TERM_BITS)).view(np.int64)]]
    terms = inside if len(inside) else terms
    keyed = mix(terms ^ _SEEDS[:, None])
    kept = keyed >> (np.uint64(64) - _RATES.astype(np.uint64))[:, None] == 0
    sums = mix(np.where(kept, mix(keyed), np.uint64(0)).sum(axis=1, dtype=np.uint64))
    return np.where(kept.any(axis=1), (sums >> np.uint64(32)) | np.uint64(1), 0).astype(np.uint32)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal hashes among the lexicons that keep a term of either text."""
    used = (one | other) != 0
    return float((one == other)[used].mean()) if used.any() else 1.0


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents in buckets by id, each followed by the first of the next one.

    Only document ids and one row for each bucket pass through the driver. The
    first document of a bucket is also sent, marked, to the end of the bucket
    before it, and the very first to the end of the last.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.count()
    count = min(MOST_BUCKETS, total // BUCKET_ROWS + 1)
    bounds = rows.where("doc_id is not null").approxQuantile(
        "doc_id", [k / count for k in range(1, count)], 0.2 / count) if count > 1 else []
    limits = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<bigint>")
    rows = rows.withColumn("bucket", F.size(F.filter(limits, lambda b: b < F.col("doc_id")))).withColumn(
        "hash", F.xxhash64("text"))
    firsts = rows.groupBy("bucket").agg(F.max(F.struct("doc_id", "hash")).alias("f")).orderBy("bucket").collect()
    follows = [(r["f"]["doc_id"], r["f"]["hash"], firsts[(k + 1) % len(firsts)]["bucket"])
               for k, r in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(follows, "first_id bigint, first_hash bigint, before int")
    marked = rows.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("first_id"))
                       & (F.col("hash") == F.col("first_hash")))
    return (rows.withColumn("marked", F.lit(False))
            .unionByName(marked.select("doc_id", "text", F.col("before").alias("bucket"), "hash",
                                       F.lit(True).alias("marked")))
            .repartition("bucket")
            .sortWithinPartitions("bucket", "marked", F.desc("doc_id"), F.desc("hash")))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit and to another document.

    Each document is compared with itself after its second half was replaced by
    the start of the next document (in descending order of doc_id; the first
    follows the last), and with that next document. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. A null text counts as empty; texts without terms are alike.
    Rows with one id stand in the order of a hash of their text.
    """
    flags = docs.sparkSession.sparkContext.broadcast(band_flags(docs))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(doc_id: int | None, text: str, mark: np.ndarray, after: str, after_mark: np.ndarray) -> tuple:
        half = len(text) // 2
        edited = (text[:len(text) - half] + after[:half]).encode()
        changed = fingerprint(edited, flags.value)
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), mark.astype(">u4").tobytes().hex(),
                changed.astype(">u4").tobytes().hex(), likeness(mark, changed), likeness(mark, after_mark))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "text", "bucket", "marked"))
            for doc_id, text, bucket, marked in zip(*columns):
                mark = fingerprint(text.encode(), flags.value)
                if last and last[0] == bucket and not last[1]:
                    rows.append(compare(*last[2:], text, mark))
                last = (bucket, marked, doc_id, text, mark)
            values = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=names)

    return _with_next(docs).select("doc_id", "text", "bucket", "marked").mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
