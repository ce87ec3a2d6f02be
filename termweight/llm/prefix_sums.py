"""Running sums over a distributed sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweight.session import cut_lineage

# Up to this many rows a lookup table is sent to every executor; a larger one
# is joined by a shuffle instead.
BROADCAST_ROWS = 100_000


def attach(df: DataFrame, lookup: DataFrame, condition: Column) -> DataFrame:
    """Left join of ``df`` with a lookup table whose size is checked first."""
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(lookup) if small else lookup, condition, "left")


def with_prefix_sums(df: DataFrame, order: list[Column], sums: dict[str, str],
                     group: str | None = None) -> DataFrame:
    """Add ``{new: column}`` sums over the rows before each row in ``order``.

    The rows are range-partitioned by ``order`` and stored with the number
    of their partition. Each partition then sums its own rows, and the totals
    of the partitions before it come from a small table with one row per
    partition (and group), so no task sees more than one partition's rows. With ``group``, a
    column that must lead ``order``, each of its values starts at 0; a null
    group is a group of its own. Null values count as 0.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    keys = [group] if group else []
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", *keys).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    offsets = totals.select(
        F.col("_part").alias("_offset_part"), *[F.col(k).alias("_offset_group") for k in keys],
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_offset_{n}") for n in sums])
    same = F.col("_part") == F.col("_offset_part")
    if group:
        same &= F.col(group).eqNullSafe(F.col("_offset_group"))
    within = (Window.partitionBy("_part", *keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.withColumns({n: F.coalesce(F.sum(c).over(within), F.lit(0))
                                 for n, c in sums.items()})
    out = attach(summed, cut_lineage(offsets), same)
    return (out.withColumns({n: F.col(n) + F.col(f"_offset_{n}") for n in sums})
            .drop("_part", "_offset_part", "_offset_group", *[f"_offset_{n}" for n in sums]))
