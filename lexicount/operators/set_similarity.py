"""Joining documents whose sets of words nearly coincide, exactly and without comparing all words of all pairs.

Each document gets a row of bits. A word flips one of them, so words that two
documents share cancel out, and their bits differ in at most as many places as
their words do. Pairs whose sizes or bits differ too much for the threshold are
out; only the few others are compared word by word. Bits are compared in blocks
of documents of similar size, spread over the cluster. Documents with equal sets
are represented by one of them, so copies don't multiply the work.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.operators.joins import small_side
from lexicount.sinks.tables import store

# Guards the limits against rounding, as in 0.7 * 30.
SLACK = 1e-9
# The most documents, and 64-bit numbers, on each side of a block.
BLOCK_ROWS, BLOCK_NUMBERS = 4096, 2**20
# The most 64-bit numbers for one document.
WIDEST = 2**12


def equal_sets(words: DataFrame) -> DataFrame:
    """(doc, first, size): for each document of a (doc, word) table without repeats, the first document with the same words."""
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "word")).alias(f"mark{seed}") for seed in (0, 1)]
    sets = words.groupBy("doc").agg(F.count(F.lit(1)).alias("size"), *marks)
    same = ["size", "mark0", "mark1"]
    first = sets.groupBy(*same).agg(F.min("doc").alias("first"))
    return sets.join(first, same).select("doc", "first", "size")


def _parity_bits(words: DataFrame, step: float) -> DataFrame:
    """(doc, size, level, width, bits): the bits of each document, in ``width`` 64-bit numbers, two to four bits a word.

    Sizes of one level are within a factor of exp(step).
    """
    sizes = words.groupBy("doc").agg(F.count(F.lit(1)).alias("size")).withColumn("level", F.floor(F.log("size") / step).cast("int"))
    width = F.pow(F.lit(2), F.ceil(F.log2(F.exp((F.col("level") + 1) * step) / 32)))
    sizes = store(sizes.withColumn("width", F.greatest(F.lit(1), F.least(F.lit(WIDEST), width)).cast("int")), "sizes")
    place = F.pmod(F.xxhash64("word"), F.col("width") * 64).cast("int")
    flips = words.join(small_side(sizes), "doc").select(*sizes.columns, place.alias("place"))
    numbers = flips.groupBy(*sizes.columns, F.expr("place div 64").cast("int").alias("at")).agg(F.bit_xor(F.expr("shiftleft(1L, place % 64)")).alias("number"))
    return numbers.groupBy(*sizes.columns).agg(F.collect_list(F.struct("at", "number")).alias("bits"))


def _in_blocks(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables of ``_parity_bits`` with (level, i, j), so that each two documents of the same or the next level meet in one block."""
    right = right.withColumn("level", F.explode(F.array(*(F.col("level") + i for i in (-1, 0, 1)))))
    rows = F.least(F.lit(BLOCK_ROWS), F.lit(BLOCK_NUMBERS) / F.max("width"))
    blocks = [side.groupBy("level").agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(n)) for side, n in ((left, "rows"), (right, "columns"))]
    grid = F.broadcast(blocks[0].join(blocks[1], "level"))
    own = lambda n: F.pmod(F.xxhash64(F.lit(1), "doc"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    a = left.join(grid, "level").withColumn("i", own("rows")).withColumn("j", every("columns"))
    b = right.join(grid, "level").withColumn("j", own("columns")).withColumn("i", every("rows"))
    return a.drop("rows", "columns"), b.drop("rows", "columns")


def close_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """(left, right, n, m): all pairs that can reach ``threshold`` by their sizes n and m and their bits."""
    share = (1 - threshold) / (1 + threshold)

    def bit_rows(table: pa.Table, width: int) -> np.ndarray:
        """The bits of documents as rows of ``width`` numbers; wider ones are folded, which cancels out shared words just the same."""
        bits = table["bits"].combine_chunks()
        found = bits.flatten()
        rows = np.zeros((table.num_rows, width), dtype=np.uint64)
        owner = np.repeat(np.arange(table.num_rows), bits.value_lengths().to_numpy())
        np.bitwise_xor.at(rows, (owner, found.field("at").to_numpy() % width), found.field("number").to_numpy().view(np.uint64))
        return rows

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [pa.table({"left": a["doc"][:0], "right": a["doc"][:0], "n": a["size"][:0], "m": a["size"][:0]})]
        for width in np.unique(b["width"].to_numpy()) if a.num_rows else ():
            some = b.filter(pa.array(b["width"].to_numpy() == width))
            narrow = min(int(width), a["width"][0].as_py())
            others, m = bit_rows(some, narrow), some["size"].to_numpy()
            for i, (own, n) in enumerate(zip(bit_rows(a, narrow), a["size"].to_numpy(), strict=True)):
                near = np.flatnonzero(np.minimum(n, m) >= threshold * np.maximum(n, m) - SLACK)
                apart = np.bitwise_count(others[near] ^ own).sum(axis=1, dtype=np.int64)
                near = near[apart <= share * (n + m[near]) + SLACK]
                if len(near):
                    ones = np.full(len(near), i)
                    found.append(pa.table({"left": a["doc"].take(ones), "right": some["doc"].take(near), "n": a["size"].take(ones), "m": some["size"].take(near)}))
        return pa.concat_tables(found)

    # A little more than the threshold allows, so that rounding never parts two sizes by two levels.
    step = 1.001 * max(-math.log(threshold), 0.1)
    a, b = _in_blocks(*(store(_parity_bits(side, step), "parity_bits") for side in (left, right)))
    block = ["level", "i", "j"]
    return a.groupBy(*block).cogroup(b.groupBy(*block)).applyInArrow(compare, "left string, right string, n long, m long")


def similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """(left, right, jaccard): every pair of documents of two (doc, word) tables whose sets reach ``threshold``.

    Neither table may repeat a word within a document. Give one document for
    each set (``equal_sets``) where copies are common. Only the words of
    documents in a close pair are moved.
    """
    pairs = store(close_pairs(left, right, threshold), "close_pairs")
    others = right.select(F.col("doc").alias("right"), "word").join(small_side(pairs.select("right").distinct()), "right", "left_semi")
    shared = left.select(F.col("doc").alias("left"), "word").join(small_side(pairs), "left").join(others, ["right", "word"])
    shared = shared.groupBy("left", "right", "n", "m").agg(F.count(F.lit(1)).alias("both"))
    jaccard = F.col("both") / (F.col("n") + F.col("m") - F.col("both"))
    return shared.select("left", "right", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)
