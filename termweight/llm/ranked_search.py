"""Ranking all documents for each of a set of queries, with exact integer scores.

The queries come in blocks. For each block, tiles of documents become dense
matrices of term impacts, which are multiplied with the matrix of the queries'
term weights. Sums are kept below 2**53, up to which a float64 holds every
integer, so the scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.llm.hashing import PIECE, binary_column

TOP = 20
# A document's share of its length in the score, in percent.
LENGTH_SHARE = 25
SATURATION = 12
# Every impact of a term on a document is below this.
IMPACT = 1_000_000
EXACT = 1 << 53
# Documents in a tile, terms in a tile, and numbers in the weights of a block of queries.
TILE_DOCUMENTS = 512
TILE_TERMS = 1024
BLOCK_WEIGHTS = 1 << 22

# A-Z in lower case; other ASCII characters than letters and digits separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

RANKED_ITEMS_SQL = """
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS terms
    FROM documents
), filled AS (
    SELECT doc_id, terms, len(terms) AS n FROM words WHERE len(terms) > 0
), totals AS (
    SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS length FROM filled
), counts AS (
    SELECT doc_id, n, term, count(*)::BIGINT AS tf
    FROM (SELECT doc_id, n, unnest(terms) AS term FROM filled) GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf
        + 12 * (75 + (25 * n * docs) // length))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term), totals
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 20
"""


def text_terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists from about ``PIECE`` bytes each."""
    text, start = (text or b"").translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def item_blocks(items: DataFrame, size: int = BLOCK_WEIGHTS) -> Iterator[list[tuple[int | None, Counter]]]:
    """The items with their term counts, in blocks with up to ``size`` pairs of an item and a term.

    An item whose terms alone exceed that is a block of its own.
    """
    block, terms = [], set()
    for row in items.select("item_id", "text").toLocalIterator():
        found = Counter()
        for piece in text_terms(row.text.encode() if row.text else None):
            found.update(piece)
        if not found:
            continue
        if block and (len(block) + 1) * len(terms | found.keys()) > size:
            yield block
            block, terms = [], set()
        block.append((row.item_id, found))
        terms |= found.keys()
    if block:
        yield block


def term_statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: k for k, term in enumerate(shared.value)}
        wanted, held, filled, length = set(place), Counter(), 0, 0
        for batch in batches:
            for text in binary_column(batch, "text"):
                size, found = 0, set()
                for piece in text_terms(text):
                    size += len(piece)
                    found |= wanted.intersection(piece)
                held.update(found)
                filled += size > 0
                length += size
        rows = [(-2, filled), (-1, length), *((place[t], n) for t, n in held.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["term", "n"])

    rows = (docs.select("text").mapInArrow(count, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    totals = {row.term: row.n for row in rows}
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(k, 0) for k in range(len(terms))], np.int64)


def weight_tiles(weights: np.ndarray, width: int = TILE_TERMS, limit: int = EXACT // IMPACT
                 ) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights (term x item) cut into tiles whose columns add up to less than ``limit``.

    Each tile has the places of its terms and their weights. A term that is too
    heavy for one tile stands in several, with a part of its weight in each.
    """
    tiles, places, rows, total = [], [], [], np.zeros(weights.shape[1], np.int64)
    for place, rest in enumerate(weights):
        while rest.any():
            part = np.minimum(rest, limit - 1)
            if rows and (len(rows) == width or places[-1] == place or (total + part).max() >= limit):
                tiles.append((np.array(places), np.array(rows, np.float64)))
                places, rows, total = [], [], np.zeros_like(total)
            places.append(place)
            rows.append(part)
            total = total + part
            rest = rest - part
    if rows:
        tiles.append((np.array(places), np.array(rows, np.float64)))
    return tiles


def _best(found: list[tuple[np.ndarray, ...]], top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` highest scores of each column with their ids; equal scores by id, null ids last."""
    scores, ids, unknown = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((ids, unknown, -scores), axis=0)[:top]
    return tuple(np.take_along_axis(part, order, 0) for part in (scores, ids, unknown))


def _tile_scores(counts: list[Counter], lengths: np.ndarray, place: dict[bytes, int],
                 tiles: list[tuple[np.ndarray, np.ndarray]], items: int) -> np.ndarray:
    """Scores (document x item) of a tile of documents; ``lengths`` has each one's length norm."""
    sizes = [len(c) for c in counts]
    row = np.repeat(np.arange(len(counts)), sizes)
    term = np.fromiter((place[t] for c in counts for t in c), np.int64, sum(sizes))
    tf = np.fromiter((n for c in counts for n in c.values()), np.int64, sum(sizes))
    impact = 1_000_000_000 * tf // (1000 * tf + SATURATION * lengths[row])
    scores = np.zeros((len(counts), items), np.int64)
    where = np.full(len(place), -1)
    for places, weights in tiles:
        where[places] = np.arange(len(places))
        column = where[term]
        where[places] = -1
        inside = column >= 0
        used, compact = np.unique(column[inside], return_inverse=True)
        dense = np.zeros((len(counts), len(used)))
        dense[row[inside], compact] = impact[inside]
        scores += (dense @ weights[used]).astype(np.int64)
    return scores


def _rank_block(docs: DataFrame, block: list[tuple[int | None, Counter]], top: int) -> DataFrame:
    """The best documents of each task's rows for a block of items: ``item, doc_id, score``."""
    terms = sorted(set().union(*(found for _, found in block)))
    filled, length, held = term_statistics(docs, terms)
    rarity = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    place = {term: k for k, term in enumerate(terms)}
    weights = np.zeros((len(terms), len(block)), np.int64)
    for column, (_, found) in enumerate(block):
        for term, n in found.items():
            weights[place[term], column] = n * rarity[place[term]]
    weights[held == 0] = 0
    shared = docs.sparkSession.sparkContext.broadcast((place, weight_tiles(weights), len(block)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, tiles, items = shared.value
        best: tuple[np.ndarray, ...] | None = None
        for batch in batches:
            ids, texts = batch.column("doc_id"), binary_column(batch, "text")
            unknown = np.asarray(ids.is_null().to_numpy(zero_copy_only=False))
            ids = ids.fill_null(0).to_numpy()
            for start in range(0, len(texts), TILE_DOCUMENTS):
                counts, lengths = [], []
                for text in texts[start:start + TILE_DOCUMENTS]:
                    size, found = 0, Counter()
                    for piece in text_terms(text):
                        size += len(piece)
                        found.update(filter(place.__contains__, piece))
                    counts.append(found)
                    lengths.append(100 - LENGTH_SHARE + LENGTH_SHARE * size * filled // max(length, 1))
                scores = _tile_scores(counts, np.array(lengths, np.int64), place, tiles, items)
                # By id first: a stable sort then settles equal scores, however many there are.
                end = start + len(counts)
                by_id = np.lexsort((ids[start:end], unknown[start:end]))
                order = by_id[np.argsort(-scores[by_id], axis=0, kind="stable")[:top]]
                tile = (np.take_along_axis(scores, order, 0), ids[start:end][order], unknown[start:end][order])
                best = _best([best, tile], top) if best else tile
        if best:
            scores, ids, unknown = best
            item = np.broadcast_to(np.arange(items), scores.shape)
            kept = scores > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(item[kept], pa.int64()), pa.array(ids[kept], pa.int64(), mask=unknown[kept]),
                 pa.array(scores[kept], pa.int64())], names=["item", "doc_id", "score"])

    names = docs.sparkSession.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)],
                                              "item bigint, item_id bigint")
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(search, "item bigint, doc_id bigint, score bigint"))
    # Every task sends its best; they are merged in many groups first, then by item.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(256))], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
                                 ).where(F.col("rank") <= top)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each row of ``items``: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z. A document's score adds up, over all terms of the item, how rare the
    term is times how much it stands out in the document. Each document is
    scored in full. Only scores above 0 are listed; equal ones stand by
    ascending ``doc_id``, null last.

    Items without a term get no rows, nor do documents without one (null texts
    among them). Each row of ``items`` is ranked by itself, also when it repeats
    an id; repeated documents take a rank each. Either table may be empty.
    """
    found = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in item_blocks(items):
        found = found.unionByName(_rank_block(docs, block, top))
    return found
