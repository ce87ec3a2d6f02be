"""One-pass, mergeable summaries of a token table.

* Document frequency and vocabulary size use HyperLogLog sketches
  (``hll_sketch_agg``): a term seen in few documents is kept as a short
  exact list, a common one as a fixed-size register array; sketches of
  different tasks or collections merge with ``hll_union_agg``.
* Heavy hitters are counted exactly: partial counts in each task leave one
  row per task and term to shuffle.
* Length quantiles use ``percentile_approx`` (a mergeable quantile summary)
  with a rank error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.session import cut_lineage

# log2 of the HLL register count: a relative standard error of about
# 1.04 / sqrt(2**14) = 0.8% once a term leaves the exact list mode.
DF_SKETCH_LG_K = 14
VOCABULARY_SKETCH_LG_K = 16


def approximate_document_frequency(tokens: DataFrame, lg_k: int = DF_SKETCH_LG_K) -> DataFrame:
    """``term, df_est`` from one HLL sketch of document ids per term.

    Reads the token table once; no (term, doc_id) de-duplication shuffle.
    """
    return (tokens.groupBy("term")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", lg_k)).cast("double")
                 .alias("df_est")))


def vocabulary_sketches(tokens: DataFrame, group_col: str,
                        lg_k: int = VOCABULARY_SKETCH_LG_K) -> DataFrame:
    """One HLL sketch of terms per group: ``<group_col>, sketch``."""
    return tokens.groupBy(group_col).agg(F.hll_sketch_agg("term", lg_k).alias("sketch"))


def approximate_vocabulary_size(tokens: DataFrame, group_col: str, total_label: str = "*",
                                lg_k: int = VOCABULARY_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct terms per group, plus a ``total_label`` row for all.

    The total is the union of the per-group sketches, not a second pass.
    """
    sketches = vocabulary_sketches(tokens, group_col, lg_k)
    per_group = sketches.select(F.col(group_col).cast("string").alias(group_col),
                                F.hll_sketch_estimate("sketch").cast("double").alias("n_terms_est"))
    total = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True))
                         .cast("double").alias("n_terms_est")) \
        .select(F.lit(total_label).alias(group_col), "n_terms_est")
    return per_group.unionByName(total)


def heavy_hitters(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Terms that hold at least ``share`` of all tokens: ``term, cf_est``.

    Tokens are counted per term once, with partial counts in each task; the
    stored counts give both the total and the terms above the share. The
    counts are exact.
    """
    counts = cut_lineage(tokens.groupBy("term").agg(F.count(F.lit(1)).alias("cf")))
    total = counts.select(F.sum("cf")).scalar()
    return (counts.where(F.col("cf") >= F.lit(share) * total)
            .select("term", F.col("cf").cast("double").alias("cf_est")))


def length_quantiles(lengths: DataFrame, quantiles: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """``q, value`` for each quantile of the ``length`` column; q = 1.0 is the exact max."""
    inner = [q for q in quantiles if q < 1.0]
    row = lengths.agg(F.percentile_approx("length", inner, accuracy).alias("p"),
                      F.max("length").alias("mx"))
    items = [F.struct(F.lit(float(q)).alias("q"), F.col("p")[i].cast("double").alias("value"))
             for i, q in enumerate(inner)]
    if any(q >= 1.0 for q in quantiles):
        items.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").cast("double").alias("value")))
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.q", "r.value")
