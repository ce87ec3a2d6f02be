"""Documents that share most of their word n-grams, by a prefix-tree join.

Two documents link when the Jaccard similarity of their sets of n-grams
reaches a threshold. All sets are put into one global order, rarest n-gram
first. Two linked sets then share an n-gram near the start of both, so only
sets with a common early n-gram can link:

1. Documents with equal sets become one node.
2. Nodes with too few early n-grams in common with any other are dropped.
3. For each group of nodes with an early n-gram in common, a prefix tree over
   the ordered sets is walked once for all of them together.
4. Connected components of the links give the groups of near copies.

Nothing is estimated: the order and the tables of counts only decide how much
work is saved. N-grams are compared by hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.components import connected_components
from termweight.llm.hashing import TEXTS_COPIED, batch_texts, bucket_counts, shingle_set
from termweight.session import cut_lineage

COUNT_BITS = 20
NODE_BITS = 22
TOKEN_BYTES = 5
GROUP_ROWS = 1024
# Share of a set by which the early part is longer than one common n-gram needs.
EXTRA = 0.05


def least_overlap(size: np.ndarray | int, other: np.ndarray | int, percent: int):
    """Fewest common n-grams of two linked sets of these sizes."""
    return -(-percent * (size + other) // (100 + percent))


def early_length(size: int, percent: int, extra: float) -> int:
    """Length of the early part of a set in which a linked set shares several n-grams.

    At least ``percent`` of the set is common to both. All but that many
    n-grams plus k therefore hold k common ones; k is ``extra`` of the set.
    The other set may be smaller by ``percent`` and hold fewer accordingly.
    """
    more = max(1, int(np.ceil(extra * size)))
    return min(size, size - -(-percent * size // 100) + more)


class PrefixTree:
    """Ordered sets as a prefix tree, walked for all sets at once.

    The sets are sorted, so the sets below a tree node are a range, and what
    they share is the common start of the first and the last.
    """

    def __init__(self, sets: list[bytes], groups: list[int], percent: int):
        self.order = sorted(range(len(sets)), key=sets.__getitem__)
        raw = [np.frombuffer(sets[i], np.uint8).reshape(-1, TOKEN_BYTES) for i in self.order]
        self.sizes = np.array([len(r) for r in raw])
        wide = np.zeros((self.sizes.sum(), 8), np.uint8)
        wide[:, :TOKEN_BYTES] = np.concatenate(raw)
        _, tokens = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
        self.sets = np.split(tokens, np.cumsum(self.sizes)[:-1])
        by_token = np.argsort(tokens, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[by_token]
        self.first = np.searchsorted(tokens[by_token], np.arange(tokens.max() + 2))
        self.percent = percent
        self.group = np.array(groups)[self.order]

    def _held(self, tokens: np.ndarray) -> np.ndarray:
        """How many of ``tokens`` each set holds."""
        starts, counts = self.first[tokens], self.first[tokens + 1] - self.first[tokens]
        skip = np.repeat(np.cumsum(counts) - counts, counts)
        rows = np.repeat(starts, counts) + np.arange(counts.sum()) - skip
        return np.bincount(self.holders[rows], minlength=len(self.sets))

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that join the sets into their groups, as positions in the input.

        The overlap of a set with a path of the tree is computed once for all
        sets below it. A set leaves a subtree when even its remaining n-grams
        could not make up the overlap needed, or when it is grouped already.
        """
        todo = [(0, len(self.sets), 0, np.zeros(len(self.sets), np.int64), np.arange(len(self.sets)))]
        while todo:
            low, high, depth, overlap, active = todo.pop()
            if high - low == 1:
                active = active[(active > low) & (self.group[active] != self.group[low])]
            else:
                active = active[active > low]
            if not len(active):
                continue
            first, last = self.sets[low], self.sets[high - 1]
            common = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:common] != last[depth:common])
            end = depth + int(differ[0]) if len(differ) else common
            if end > depth:
                overlap = overlap + self._held(first[depth:end])
            shortest, longest = self.sizes[low:high].min(), self.sizes[low:high].max()
            reach = overlap[active] + np.minimum(self.sizes[active] - overlap[active], longest - end)
            active = active[reach >= least_overlap(shortest, self.sizes[active], self.percent)]
            if len(first) == end:
                enough = overlap[active] >= least_overlap(end, self.sizes[active], self.percent)
                for other in active[enough & (active > low)]:
                    if self.group[other] != self.group[low]:
                        self.group[self.group == self.group[other]] = self.group[low]
                        yield self.order[low], self.order[int(other)]
                low += 1
            while low < high:
                token = self.sets[low][end]
                step = low + 1
                while step < high and self.sets[step][end] == token:
                    step += 1
                todo.append((low, step, end, overlap, active))
                low = step


def _tree_links(percent: int):
    """Links within runs of rows of one part: ``a, b`` (nodes)."""

    def solve(nodes: list[int], groups: list[int], sets: list[bytes]) -> pa.RecordBatch:
        found = list(PrefixTree(sets, groups, percent).links()) if len(nodes) > 1 else []
        return pa.RecordBatch.from_pydict({
            "a": pa.array([nodes[x] for x, _ in found], pa.int64()),
            "b": pa.array([nodes[y] for _, y in found], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, nodes, groups, sets = None, [], [], []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("part", "node", "component", "tokens"))
            for key, node, group, tokens in zip(*columns):
                if key != now:
                    yield solve(nodes, groups, sets)
                    now, nodes, groups, sets = key, [], [], []
                nodes.append(node)
                groups.append(group)
                sets.append(tokens)
        yield solve(nodes, groups, sets)

    return run


def _ordered_sets(docs: DataFrame, words: int, counts: np.ndarray, percent: int,
                  wanted: np.ndarray | None = None) -> DataFrame:
    """Each document's set in the global order: ``doc_id, node, n, tokens``.

    ``node`` is a hash of the whole set (null when it is empty). ``tokens``
    holds its early n-grams, or with ``wanted`` (flags by node hash) all
    n-grams of the nodes flagged, cut to ``TOKEN_BYTES`` bytes each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((counts, wanted))
    whole = wanted is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, flags = shared.value
        # Few sets are held at a time, whatever the number of rows in a batch.
        for batch in (b.slice(k, TEXTS_COPIED) for b in batches for k in range(0, b.num_rows, TEXTS_COPIED)):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id"), batch_texts(batch)):
                found = shingle_set(text, words)
                size = len(found)
                node = int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "big")
                if whole and not (size and flags[node >> (64 - NODE_BITS)]):
                    continue
                ordered = found[np.lexsort((found, weights[(found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))]
                if whole:
                    kept = ordered.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - TOKEN_BYTES:].tobytes()
                else:
                    kept = ordered[:early_length(size, percent, EXTRA)].view(np.int64) if size else found.view(np.int64)
                signed = node - (1 << 64) if node >> 63 else node
                rows.append((doc_id.as_py(), signed if size else None, size, kept))
            ids, nodes, sizes, tokens = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "node": pa.array(nodes, pa.int64()),
                "n": pa.array(sizes, pa.int64()),
                "tokens": pa.array(tokens, pa.binary() if whole else pa.list_(pa.int64()))})

    kind = "binary" if whole else "array<bigint>"
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, f"doc_id bigint, node bigint, n bigint, tokens {kind}"))


def _shared_tokens(early: DataFrame) -> DataFrame:
    """Rows ``node, token`` whose token occurs for other nodes too, with its group of nodes.

    Tokens that occur for the same nodes get the same ``members`` and
    ``rows``, so the group needs to be looked at only once.
    """
    groups = (early.groupBy("token")
              .agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("node")).alias("members"))
              .where("rows > 1"))
    return early.join(groups, "token")


def _group_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of the same group that aren't in one component yet: ``a, b``.

    Groups of more than ``GROUP_ROWS`` nodes are dealt into blocks, and each two
    blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("rows") / GROUP_ROWS)
    own = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    paired = members.withColumn("other", other).select("node", "component", F.xxhash64(
        "members", "rows", F.least(own, "other"), F.greatest(own, "other")).alias("part"))
    return (paired.join(sets, "node").repartition("part").sortWithinPartitions("part")
            .select("part", "node", "component", "tokens")
            .mapInArrow(_tree_links(percent), "a bigint, b bigint"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near copies: ``doc_id, n_shingles, component_id``.

    Documents link when ``percent`` of the union of their ``words``-word
    shingles is common to both; ``component_id`` is the smallest doc_id
    reachable by links. A text with fewer words has its whole word sequence
    as one shingle. Null, empty and blank texts have no shingle and link with
    nothing. Each row of ``docs`` gives one row, repeated rows included.

    A group of nodes is compared in blocks of ``GROUP_ROWS`` rows, so no task
    holds more than two blocks of it.
    """
    def shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (shingle_set(text, words) for text in batch_texts(batch))

    counts = bucket_counts(docs.select("text"), shingles, COUNT_BITS)
    sets = cut_lineage(_ordered_sets(docs, words, counts, percent))
    distinct = (sets.where("node is not null").groupBy("node")
                .agg(F.first("n").alias("n"), F.first("tokens").alias("tokens")))
    early = _shared_tokens(distinct.select(
        "node", "n", F.posexplode("tokens").alias("at", "token"))).select("node", "n", "at", "token")

    fewest = F.greatest(F.lit(1), F.floor(F.lit(EXTRA) * F.col("n") * percent / 100))
    early = cut_lineage(early)
    likely = early.groupBy("node", "n").agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= fewest)
    single = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    first = (early.where(F.col("at") < single).join(likely.select("node"), "node", "left_semi"))
    # Where two sets have their first n-gram in common, the rest of either must
    # hold the overlap they need, even with the smallest set there.
    smallest_set = first.groupBy("token").agg(F.min("n").alias("least"))
    needed = F.ceil(percent * (F.col("n") + F.col("least")) / (100 + percent))
    roomy = first.join(smallest_set, "token").where(F.col("n") - F.col("at") >= needed)
    members = cut_lineage(_shared_tokens(roomy.select("node", "token"))
                          .select("members", "rows", "node").distinct())

    def flagged(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)

    wanted = bucket_counts(members.select("node").distinct(), flagged, NODE_BITS) > 0
    whole = (_ordered_sets(docs, words, counts, percent, wanted)
             .groupBy("node").agg(F.first("tokens").alias("tokens")))
    whole = cut_lineage(whole)

    # Most near copies meet in the largest group that each of them is in. Groups
    # that hold only one component after that have nothing left to link.
    largest = members.groupBy("node").agg(F.max(F.struct("rows", "members")).alias("g"))
    home = largest.select("node", "g.*", F.col("node").alias("component"))
    links = cut_lineage(_group_links(home, whole, percent))
    labels = members.join(connected_components(links), "node", "left").select(
        "members", "rows", "node", F.coalesce("component", "node").alias("component"))
    open_groups = (labels.groupBy("members", "rows")
                   .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low <> high").select("members", "rows"))
    rest = labels.join(open_groups, ["members", "rows"])
    groups = connected_components(links.unionByName(_group_links(rest, whole, percent)))

    labelled = sets.select("doc_id", "n", "node").join(groups, "node", "left").select(
        "doc_id", "n", F.coalesce("component", "node").alias("component"))
    smallest = (labelled.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
