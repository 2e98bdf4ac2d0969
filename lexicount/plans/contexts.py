"""Words that are used in the same contexts.

A word is described by the words next to it, weighted by how much more often
they meet than by chance. Each neighbour adds to a few places of a short vector,
drawn by its hash, so vectors have the same width for any vocabulary, and words
with the same neighbours get close vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.plans.common import words
from lexicount.sinks.tables import store

REACH = 2
WIDTH = 512
PLACES = 8
# A word is frequent with this part of all occurrences, so there are at most 20,000 such words.
FREQUENT = 5e-5
LEAST_SEEN = 10


def neighbour_counts(occurrences: DataFrame, reach: int = REACH) -> DataFrame:
    """(word, other, n): how often ``other`` stands up to ``reach`` kept words from ``word`` in a line (line_id, pos, word)."""
    line = Window.partitionBy("line_id").orderBy("pos")
    others = F.array_compact(F.array(*(F.lag("word", i).over(line) for i in (*range(-reach, 0), *range(1, reach + 1)))))
    return occurrences.select("word", others.alias("others")).select("word", F.explode("others").alias("other")).groupBy("word", "other").agg(F.count(F.lit(1)).alias("n"))


def context_vectors(pairs: DataFrame, frequent: float = FREQUENT, least: int = LEAST_SEEN) -> DataFrame:
    """(word, places): the context vector of each frequent word, as index and value. ``pairs`` is read several times."""
    sums = store(pairs.groupBy("word").agg(F.sum("n").alias("total")), "context_totals")
    everything = sums.agg(F.sum("total")).first()[0] or 0
    often = sums.where((F.col("total") >= frequent * everything) & (F.col("total") >= least))
    others = sums.select(F.col("word").alias("other"), F.col("total").alias("other_total"))
    weight = F.log(F.col("n") * everything / F.col("total") / F.col("other_total"))
    known = pairs.join(F.broadcast(often), "word").join(others, "other").select("word", "other", weight.alias("weight")).where("weight > 0")
    known = known.repartition("word")  # else every task would hold the vectors of all words
    drawn = F.transform(F.array(*map(F.lit, range(PLACES))), lambda i: F.xxhash64("other", i))
    known = known.select("word", "weight", F.explode(drawn).alias("drawn"))
    signed = F.col("weight") * F.when(F.col("drawn") < 0, -1).otherwise(1)
    places = known.groupBy("word", F.pmod("drawn", F.lit(WIDTH)).cast("int").alias("place")).agg(F.sum(signed).alias("value"))
    return places.groupBy("word").agg(F.collect_list(F.struct("place", "value")).alias("places"))


def nearest_words(vectors: DataFrame, k: int = 10) -> DataFrame:
    """(word, rank, related, cosine): the k closest other words of each in a table of ``context_vectors``; ties by word."""
    rows = sorted(vectors.collect())  # at most 1 / FREQUENT words
    names = [r["word"] for r in rows]
    matrix = np.zeros((len(rows), WIDTH), dtype=np.float32)
    for own, r in zip(matrix, rows, strict=True):
        own[[p["place"] for p in r["places"]]] = [p["value"] for p in r["places"]]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast((names, matrix))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = shared.value
        for batch in batches:
            for own in np.array_split(batch.column("id").to_numpy(), batch.num_rows // 256 + 1):
                near = np.round(matrix[own] @ matrix.T, 5)
                near[np.arange(len(own)), own] = -2
                best = np.argsort(-near, axis=1, kind="stable")[:, : min(k, len(names) - 1)]
                found = [(names[i], rank, names[j], float(near[row, j])) for row, i in enumerate(own) for rank, j in enumerate(best[row], 1) if near[row, j] > 0]
                columns = list(zip(*found, strict=True)) or [[]] * 4
                kinds = (pa.string(), pa.int64(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["word", "rank", "related", "cosine"])

    return spark.range(len(names)).mapInArrow(compare, "word string, rank long, related string, cosine double")


def related_words(spark: SparkSession, root: str) -> DataFrame:
    """For each frequent kept word, the ten words used in the most similar contexts."""
    pairs = store(neighbour_counts(words(spark, root, ["line_id"], with_pos=True)), "neighbours")
    return nearest_words(context_vectors(pairs))
