"""Counting kept words.

Every count is a ``groupBy`` with partial aggregation: each map task emits
at most one row per key, so a very frequent word or a very large document
never sends more than one row per task into the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def count_words(words: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., word, cnt): kept occurrences per key and word."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))


def count_tokens(words: DataFrame, keys: Sequence[str] = (), name: str = "kept_tokens") -> DataFrame:
    """Number of rows per key; one row (0 allowed) when there are no keys."""
    if not keys:
        return words.agg(F.count(F.lit(1)).alias(name))
    return words.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate a count table to coarser keys."""
    return counts.groupBy(*keys).agg(F.sum("cnt").cast("long").alias("cnt"))


def observe_kept_tokens(words: DataFrame, name: str = "kept_tokens") -> tuple[DataFrame, Observation]:
    """Attach the kept-token counter to a plan as a metric.

    The count is gathered while the plan runs (for example while its counts
    are written), so it needs no second pass.  Observe the word occurrences,
    below the aggregation: directly below a global sort the metric can be
    counted twice.
    """
    obs = Observation(name)
    return words.observe(obs, F.count(F.lit(1)).alias(name)), obs
