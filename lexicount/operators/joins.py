"""Size-checked broadcast of small side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side table is broadcast only when it has at most this many rows; a
# larger one is joined with an ordinary shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows.

    The count reads at most ``limit + 1`` rows, so checking a huge table costs
    no more than checking a small one.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
