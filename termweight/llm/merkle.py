"""Hash trees over the rows of a dataset, with a proof for each row.

Every level is a table of nodes. Nodes find their siblings by computed
positions, and the first node of each run writes the parent. So all groups
of rows, large and small, grow at once, and no task sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.llm.prefix_sums import with_prefix_sums
from termweight.session import cut_lineage

ARITY = 3
_PROOF = "array<struct<left:string,right:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of values written as ``-`` if null, else as byte count, ``:`` and value."""
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                   F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the digests beside its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _sibling(at: Column, shift: int, arity: int) -> Column:
    """Position of the node ``shift`` places on within the same run of ``arity``, starting over at its end."""
    if arity == 2:
        return at.bitwiseXOR(F.lit(1).cast("long"))
    return at - at % arity + (at + shift) % arity


def _grow(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, and the top of each tree.

    ``nodes`` has ``tree, at, width, digest``; ``width`` is the number of the tree's nodes
    on this level. A level adds ``left`` and ``right``, the joined digests of a node's siblings.
    """
    levels, tops = [], nodes.where("width = 1")
    longest = nodes.agg(F.max("width")).first()[0] or 0
    while longest > 1:
        level = nodes.where("width > 1")
        others = level.select("tree", F.col("at").alias("_at"), F.col("digest").alias("_digest"))
        slot = F.col("at") % arity
        sides = {"left": [], "right": []}
        for k in range(1, arity):
            beside = others.select("tree", F.col("_at").alias(f"_at{k}"), F.col("_digest").alias(f"_digest{k}"))
            level = (level.withColumn(f"_at{k}", _sibling(F.col("at"), k, arity))
                     .join(beside, ["tree", f"_at{k}"], "left"))
            digest = F.coalesce(f"_digest{k}", F.lit(""))
            sides["left"].append(F.when(slot + k >= arity, digest).otherwise(""))
            sides["right"].append(F.when(slot + k < arity, digest).otherwise(""))
        level = cut_lineage(level.select("tree", "at", "width", "digest",
                                         *[F.concat(*parts).alias(side) for side, parts in sides.items()]))
        levels.append(level)
        nodes = level.where(slot == 0).select(
            "tree", (F.col("at") / arity).cast("long").alias("at"),
            F.ceil(F.col("width") / arity).alias("width"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        tops = tops.unionByName(nodes.where("width = 1"))
        longest = -(-longest // arity)
    return levels, tops


def _proofs(levels: list[DataFrame], arity: int) -> DataFrame | None:
    """The siblings on the way up from each node of the first level: ``tree, at, proof``."""
    found = None
    for level in reversed(levels):
        step = F.array(F.struct("left", "right"))
        if found is None:
            found = level.select("tree", "at", step.alias("proof"))
            continue
        above = found.select("tree", F.col("at").alias("_up"), F.col("proof").alias("_above"))
        found = (level.withColumn("_up", (F.col("at") / arity).cast("long")).join(above, ["tree", "_up"], "left")
                 .select("tree", "at", F.concat(step, F.coalesce("_above", F.array().cast(_PROOF))).alias("proof")))
    return found


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id",
                arity: int = ARITY) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all) and ``proof`` to rows with a digest.

    Within a group the leaves stand by ``order``. Each run of ``arity`` nodes,
    the last one may be shorter, becomes one node, until one is left. The
    groups' tops, ordered by group in bytes, form the last tree likewise.
    ``fold(leaf, proof)`` gives ``root`` for an unchanged row.

    Null groups are one group and come first, as do null values of ``order``.
    Rows with one value of ``order`` stand by their digests, so equal rows
    in any order give the same root. An empty table gives an empty result.
    """
    made = ("subroot", "root", "proof")
    name = F.col(f"`{group}`").cast("string")
    # Sorts as the groups do, with null first.
    tree = F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    kept = [c for c in rows.columns if c not in made]
    leaves = cut_lineage(rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), tree.alias("tree"),
                                     F.col(f"`{order}`").alias("key"), F.col(f"`{leaf}`").alias("digest"),
                                     F.lit(1).alias("one")))
    placed = with_prefix_sums(leaves, [F.col("tree"), F.col("key").asc_nulls_first(), F.col("digest")],
                              {"at": "one"}, group="tree")
    sizes = cut_lineage(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("width")))
    placed = cut_lineage(placed.join(sizes, "tree").select("row", "tree", "at", "width", "digest"))
    levels, tops = _grow(placed.drop("row"), arity)

    tops = cut_lineage(tops.select("digest", F.col("tree").alias("name"), F.lit("").alias("tree"), F.lit(1).alias("one")))
    groups = tops.count()
    tops = cut_lineage(with_prefix_sums(tops, [F.col("name")], {"at": "one"})
                       .select("name", "tree", "at", F.lit(groups).cast("long").alias("width"), "digest"))
    upper, roots = _grow(tops.drop("name"), arity)

    empty = F.array().cast(_PROOF)
    top_proofs = _proofs(upper, arity)
    ends = tops.select(F.col("name").alias("tree"), "at", F.col("digest").alias("subroot"))
    if top_proofs is None:
        ends = ends.withColumn("_top_proof", empty)
    else:
        ends = ends.join(top_proofs.select("at", F.col("proof").alias("_top_proof")), "at")
    root = roots.select(F.col("digest").alias("root"))
    ends = cut_lineage(ends.drop("at").join(F.broadcast(root)))
    proofs = _proofs(levels, arity)
    if proofs is None:
        placed = placed.withColumn("_proof", empty)
    else:
        placed = placed.join(proofs.select("tree", "at", F.col("proof").alias("_proof")), ["tree", "at"], "left")
    return placed.join(ends, "tree").select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], "subroot", "root",
        F.concat(F.coalesce("_proof", empty), "_top_proof").alias("proof"))
