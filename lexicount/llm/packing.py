"""Packing documents into training sequences, as a cutting-stock problem.

A text longer than a sequence first gives whole sequences of its own. What is
left of each text is counted by length, and column generation finds the
patterns of lengths that fill sequences best: a linear program weighs the
patterns known so far, and a knapsack search over its prices finds a better
one, until there is none. The rounded patterns are then filled with the
documents, ranked within each length. Documents that no good pattern takes are
chained and cut where a sequence is full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import bound_batches, read_documents, stored
from lexicount.llm.token_ids import text_encoder

SEQUENCE = 2048
UNIT = 8
MOST_PADDING = 0.01
END_ID = 1
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """How often to take each size so that the sum of prices is highest and that of sizes at most ``room``."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, side="right")
        worth[space] = worth[space - 1]
        if fits:
            values = prices[:fits] + worth[space - sizes[:fits]]
            if values.max() > worth[space] + 1e-12:
                last[space] = values.argmax()
                worth[space] = values.max()
    pattern, space = np.zeros(len(sizes), dtype=np.int64), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return pattern, worth[room]


def first_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """A pattern for each size, by filling up with the largest pieces left until that size is used up.

    Each comes with the place of its size, in the order in which sizes are used up.
    """
    left, unused, patterns = demand.astype(float), np.ones(len(sizes), dtype=bool), []
    while unused.any():
        pattern, space = np.zeros(len(sizes), dtype=np.int64), room
        for i in np.flatnonzero(unused)[::-1].tolist():
            pattern[i], space = divmod(space, int(sizes[i]))
        taken = np.flatnonzero(pattern)
        ratios = left[taken] / pattern[taken]
        left[taken] = np.maximum(0, left[taken] - ratios.min() * pattern[taken])
        unused[taken[ratios.argmin()]] = False
        patterns.append((int(taken[ratios.argmin()]), pattern))
    return patterns


def exchange(inverse: np.ndarray, change: np.ndarray, out: int) -> None:
    """Update a basis' inverse for a pattern that takes the place ``out``; ``change`` is the inverse times that pattern."""
    inverse[out] /= change[out]
    others = np.arange(len(change)) != out
    inverse[others] -= np.outer(change[others], inverse[out])


def patterns_for(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a row) and how often to use each so that they take ``demand`` pieces of each size in the fewest sequences; not rounded.

    ``sizes`` ascend. The search ends within a thousandth of the best number
    of sequences. Any step leaves a valid solution, so it may also end after a
    number of steps that depends on the number of sizes alone.
    """
    patterns, inverse = np.diag(room // sizes), np.diag(1.0 / (room // sizes))
    for out, pattern in first_patterns(sizes, demand, room):
        exchange(inverse, inverse @ pattern, out)
        patterns[out] = pattern
    used = inverse @ demand
    for _ in range(4 * len(sizes)):
        pattern, worth = best_pattern(inverse.sum(axis=0), sizes, room)
        if worth <= 1.001:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        used = used - ratios[out] * change
        used[out] = ratios[out]
        exchange(inverse, change, out)
        patterns[out] = pattern
    return patterns, np.maximum(used, 0)


@dataclass(frozen=True)
class Plan:
    """Of each size in units: where runs of ranks begin, and the first sequence and number of sequences of each run; ranks from the last beginning on have no pattern."""

    begins: dict[int, np.ndarray]
    first: dict[int, np.ndarray]
    copies: dict[int, np.ndarray]
    sequences: int


def make_plan(counts: dict[int, int], room: int, most_padding: float = MOST_PADDING) -> Plan:
    """Whole numbers of well-filled patterns for ``counts`` pieces of each size."""
    sizes = np.array(sorted(counts), dtype=np.int64)
    left = np.array([counts[s] for s in sizes.tolist()], dtype=np.int64)
    patterns, used = patterns_for(sizes, left.astype(float), room) if len(sizes) else (np.zeros((0, 0), dtype=np.int64), np.zeros(0))
    full = room - patterns @ sizes <= max(0, int(most_padding * room))
    times = np.where(full, np.floor(used + 1e-9), 0).astype(np.int64)
    left = left - times @ patterns
    for p in np.argsort(-(used - np.floor(used)), kind="stable"):
        if full[p] and (patterns[p] <= left).all():
            times[p] += 1
            left = left - patterns[p]
    starts = np.cumsum(times) - times
    begins, first, copies = {}, {}, {}
    for i, size in enumerate(sizes.tolist()):
        own = np.repeat(np.flatnonzero(times * patterns[:, i]), patterns[times * patterns[:, i] > 0, i])
        begins[size] = np.concatenate(([0], np.cumsum(times[own])))
        first[size], copies[size] = starts[own], times[own]
    return Plan(begins, first, copies, int(times.sum()))


def cut_documents(docs: DataFrame, tokenizer: str, keeps_space: bool = False, end_id: int = END_ID, sequence: int = SEQUENCE) -> DataFrame:
    """The ids of every text, ``end_id`` last, in pieces of ``sequence`` ids and a shorter last one; a null text counts as empty."""
    bound_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer, keeps_space, "<u4"), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                ids += end
                rows += [(doc_id, at // 4, len(own := ids[at : at + 4 * sequence]) // 4, len(ids) // 4, own) for at in range(0, len(ids), 4 * sequence)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _running(rows: DataFrame, value: Column, *keys: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows with the same keys.

    Rows are summed within the part of the table that they were written in,
    and the parts' sums are added up apart, so no group meets in one task.
    """
    part = F.shiftright("piece", 33)
    rows = rows.withColumn("part", part).withColumn("value", value)
    sums = rows.groupBy("part", *keys).agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("part", *keys, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy("part", *keys).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("own_before", F.coalesce(F.sum("value").over(within), F.lit(0)))
    return rows.join(sums, ["part", *keys]).withColumn("before", F.col("parts_before") + F.col("own_before")).drop("part", "value", "parts_before", "own_before")


def pack(pieces: DataFrame, sequence: int = SEQUENCE, unit: int = UNIT) -> DataFrame:
    """Place every piece in a sequence of at most ``sequence`` ids.

    ``pieces`` are those of ``cut_documents``, each with a number ``piece``
    from ``monotonically_increasing_id``, read from storage. Lengths are
    rounded up to ``unit`` ids for the patterns only. The result has doc_id,
    start, length, doc_tokens, ids, sequence_id and offset; a piece that had
    to be cut has a row for each part.
    """
    small = pieces.select("piece", "length", F.ceil(F.col("length") / unit).cast("int").alias("size"))
    counts = {r["size"]: r["count"] for r in small.groupBy("size").count().collect()}  # at most sequence / unit rows
    plan = make_plan(counts, sequence // unit)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("size").to_numpy(), batch.column("before").to_numpy()
            found = np.full(len(size), -1, dtype=np.int64)
            for own in np.unique(size):
                at, begins = np.flatnonzero(size == own), plan.begins[own]
                run = np.searchsorted(begins, rank[at], side="right") - 1
                at, run = at[run < len(begins) - 1], run[run < len(begins) - 1]
                found[at] = plan.first[own][run] + (rank[at] - begins[run]) % np.maximum(1, plan.copies[own][run])
            yield pa.RecordBatch.from_arrays([batch.column("piece"), batch.column("length"), pa.array(found)], ["piece", "length", "sequence_id"])

    ranked = _running(small, F.lit(1), "size").select("piece", "length", "size", "before")
    placed = stored(ranked.mapInArrow(place, "piece long, length long, sequence_id long"), "placed")
    earlier = Window.partitionBy("sequence_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where("sequence_id >= 0").select("piece", F.lit(0).cast("long").alias("from"), F.col("length").alias("taken"), "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    chained = _running(placed.where("sequence_id < 0").select("piece", "length"), F.col("length"))
    room = sequence - F.col("before") % sequence
    parts = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.least("length", room).alias("taken")), F.struct(room.alias("from"), (F.col("length") - room).alias("taken")))
    cut = chained.select("piece", "before", F.explode(parts).alias("p")).where("p.taken > 0").withColumn("at", F.col("before") + F.col("p.from"))
    cut = cut.select("piece", "p.from", "p.taken", (F.floor(F.col("at") / sequence) + plan.sequences).alias("sequence_id"), (F.col("at") % sequence).alias("offset"))
    own = F.when(F.col("taken") == F.col("length"), F.col("ids")).otherwise(F.expr("substring(ids, int(4 * from + 1), int(4 * taken))"))
    return pieces.join(whole.unionByName(cut), "piece").select("doc_id", (F.col("start") + F.col("from")).alias("start"), F.col("taken").alias("length"), "doc_tokens", own.alias("ids"), "sequence_id", "offset")


def pack_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and pack all texts of ``docs``; ``tokenizers`` is the folder with the vocabulary files, by default that in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(cut_documents(docs, tokenizer).withColumn("piece", F.monotonically_increasing_id()), "pieces"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    Rows: doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the piece's ids), doc_tokens (the end id included),
    sequence_id, offset.
    """
    packed = pack_texts(read_documents(spark, root, "doc_id", "text"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
