"""Rows that belong to long sequences, with what stands before and after them.

A window over a whole sequence would put a very long one into one task. Here
rows are numbered over a distributed sort and dealt into chunks, each with the
few rows around it that its own rows look at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lexicount.operators.ranking import number_rows

CHUNK_ROWS = 10_000


def in_chunks(rows: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int, size: int = CHUNK_ROWS) -> tuple[DataFrame, WindowSpec]:
    """``rows`` with ``_chunk`` and ``_own``, and the window to look at up to ``reach`` rows before or after within.

    Each chunk also has the ``reach`` rows before and after it, with ``_own``
    false: leave them out when all windows are applied.
    """
    numbered = number_rows(rows, keys, order, rank="_at")
    chunk = lambda at: F.floor(at / size)
    chunks = F.sequence(F.greatest(chunk(F.col("_at") - reach), F.lit(0)), chunk(F.col("_at") + reach))
    dealt = numbered.withColumn("_chunk", F.explode(chunks)).withColumn("_own", F.col("_chunk") == chunk(F.col("_at")))
    return dealt, Window.partitionBy(*keys, "_chunk").orderBy("_at")


def nearby(items: str, window: WindowSpec, first: int, last: int) -> Column:
    """The arrays ``items`` of the rows from ``first`` to ``last`` (relative to the current one), joined in order."""
    return F.flatten(F.collect_list(items).over(window.rowsBetween(first, last)))
