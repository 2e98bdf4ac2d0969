"""Deterministic rankings: count descending, then word in code-point order.

Spark compares strings by their UTF-8 bytes, which is code-point order, so
``word`` ascending is the required tie-break with no collation work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.session import cut_lineage

# Scores that agree in so many significant digits are ordered as ties.
SCORE_DIGITS = 9


def frequency_order() -> list[Column]:
    """Count descending, then word ascending."""
    return [F.desc("cnt"), F.asc("word")]


def without_noise(score: str) -> Column:
    """A score to order by: scores that differ only by floating-point noise become equal, so the next column decides."""
    magnitude = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(score))))
    return F.when(F.col(score) == 0, F.lit(0.0)).otherwise(F.round(F.col(score) / magnitude, SCORE_DIGITS) * magnitude)


def _order(order: Sequence[Column | str] | None) -> list[Column | str]:
    return list(order) if order is not None else frequency_order()


def top_k(
    counts: DataFrame,
    keys: Sequence[str],
    k: int,
    order: Sequence[Column | str] | None = None,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each key group, numbered 1..k without ties.

    With keys, ``row_number`` under a ``rank <= k`` filter lets Spark limit
    each group inside every map task before the shuffle, so even a document
    holding a third of the corpus sends at most k rows per task.  Without
    keys, ``orderBy().limit()`` becomes a distributed take-ordered.
    """
    ordering = _order(order)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*ordering)
        return counts.withColumn(rank, F.row_number().over(w).cast("long")).where(
            F.col(rank) <= k
        )
    top = counts.orderBy(*ordering).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*ordering)).cast("long"))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] | None = None,
    rank: str = "rank",
) -> DataFrame:
    """Number every row of each key group 1, 2, 3 in ``order``, with no limit.

    A window over the whole group would put a huge group into one task.
    Instead the rows are range-partitioned on (keys, order), so a large group
    spreads over many partitions; each partition numbers its rows locally,
    and a small table of per-partition group sizes gives each slice its
    offset.  The sorted rows are checkpointed so both passes see the same
    partitioning.
    """
    ordering = _order(order)
    sort_cols = [F.col(k) for k in keys] + [F.col(c) if isinstance(c, str) else c for c in ordering]
    ranked = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
    )
    ranked = cut_lineage(ranked)
    blocks = ranked.groupBy("_part", *keys).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = ranked.join(blocks, ["_part", *keys])
    out = out.withColumn(rank, (F.col("_idx") - F.col("_first") + 1 + F.col("_before")).cast("long"))
    return out.drop("_part", "_idx", "_first", "_n", "_before")
