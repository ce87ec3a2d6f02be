"""Mixing the sources of a collection to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.llm.prefix_sums import attach, with_prefix_sums
from termweight.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
PLAN_COLUMNS = ["size", "source_size", "target", "taken"]


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   max_epochs: float) -> DataFrame:
    """Word budget of each source: ``_name, source_size, target``.

    Sources in code-point order (null last) take the weights in turn,
    starting over after the last. Together the budgets make ``share`` times
    all words. No budget exceeds ``max_epochs`` times its source; what the
    others must take over is shared by weight. That level is found in one
    pass: with the sources ordered by size per weight, it is the greatest
    of (words left) / (weight left) over the sources.
    """
    sources = sizes.groupBy(F.col("_source").alias("_name")).agg(F.sum("_size").alias("source_size"))
    ranked = with_prefix_sums(sources.withColumn("_one", F.lit(1)),
                              [F.col("_name").asc_nulls_last()], {"_rank": "_one"})
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_rank") % len(weights) + 1).cast("int"))
    capped = ranked.select("_name", "source_size", weight.alias("_weight"),
                           (F.col("source_size") * float(max_epochs)).alias("_cap"))
    filled = cut_lineage(with_prefix_sums(
        capped, [(F.col("_cap") / F.col("_weight")).asc(), F.col("_name").asc_nulls_last()],
        {"_cap_before": "_cap", "_weight_before": "_weight"}))
    total = filled.agg((F.sum("source_size") * float(share)).alias("_words"),
                       F.sum("_weight").alias("_all"))
    level = (filled.crossJoin(F.broadcast(total))
             .agg(F.max((F.col("_words") - F.col("_cap_before"))
                        / (F.col("_all") - F.col("_weight_before"))).alias("_level")))
    return filled.crossJoin(F.broadcast(level)).select(
        "_name", "source_size",
        F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))


def plan_mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             max_epochs: float = 2, seed: int = 17) -> DataFrame:
    """How many words of each row a weighted mix of the sources takes.

    Adds ``size``, ``source_size``, ``target`` (the source's budget) and
    ``taken``; input columns of these names are replaced. Rows of a source
    stand in the order of a hash of ``key``; whole passes over the source are
    taken while they fit the budget, then rows in that order until it is
    used up, the last of them in part. So each source takes its rounded
    budget exactly. The same rows give the same mix.

    A null source is a source of its own. Null or empty texts have size 0 and
    are never taken. Rows with one key follow each other. An empty table
    gives an empty plan.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row.alias("_row"), F.col(source).alias("_source"),
                        size.cast("long").alias("_size"),
                        F.xxhash64(F.lit(seed), F.col(key)).alias("_key"))
    placed = cut_lineage(with_prefix_sums(
        keyed, [F.col("_source").asc_nulls_last(), F.col("_key"), F.col("_size")],
        {"_before": "_size"}, group="_source"))
    targets = cut_lineage(source_targets(placed, list(weights), share, max_epochs))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("_before")
    taken = passes * F.col("_size") + F.greatest(F.lit(0), F.least(F.col("_size"), rest))
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c not in PLAN_COLUMNS]
    return (attach(placed, targets, F.col("_source").eqNullSafe(F.col("_name")))
            .select(*kept, F.col("_size").alias("size"), "source_size", "target",
                    taken.cast("long").alias("taken")))


def mixed_documents(plan: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: one row for each time a document is taken.

    ``epoch`` counts the copies of a document from 0. A document of which
    only some words are taken ends after them. Documents not taken are gone.
    """
    last = (F.ceil(F.col("taken") / F.col("size")) - 1).cast("int")
    copies = plan.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), last)))
    words = F.col("taken") - F.col("epoch") * F.col("size")
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1)),
                               F.lit(1), words.cast("int")), "")
    return copies.withColumn(text, F.when(words < F.col("size"), cut).otherwise(F.col(text)))
