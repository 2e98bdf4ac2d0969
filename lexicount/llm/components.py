"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.common import stored


def join_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Link ``a[i]`` with ``b[i]``, where ``roots`` leads every member of a group to its smallest one."""
    while True:
        one, two = roots[a], roots[b]
        apart = one != two
        if not apart.any():
            return
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(roots, np.maximum(one, two), np.minimum(one, two))
        while (roots != (higher := roots[roots])).any():
            roots[:] = higher


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``links`` (columns ``a`` and ``b``) but the roots.

    Alternates between linking each node's larger and its smaller neighbours
    to the smallest of them, until every node is linked to its root alone. The
    number of steps grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = stored(smaller.select("l.*").where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
