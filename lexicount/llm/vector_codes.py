"""Compression of vectors to a few bytes with product codebooks, in exact integers.

Vectors are cut into parts, and k-means finds a codebook for each part. To spare
most distances, chunks of vectors are laid out once: each part of a chunk is
sorted along a Hilbert curve and cut into flat blocks of neighbours, each with
its box (least and greatest component) and the sum of its members. A codebook
entry whose distance to a box is greater than another entry's greatest distance
to it is nearest to none of the block. Only the entries left are compared with
the members, and a block with one entry left gives its sum without a look at
them.

A round reads all chunks and returns one small table of sums, so its cost grows
with the vectors alone. No step shuffles vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicount.llm.common import stored
from lexicount.operators.joins import small_side
from lexicount.sources.tables import read_table

EMBEDDINGS_SCHEMA = T.StructType(
    [T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("label", T.IntegerType())]
)
SCALE = 4096
# Squared distances of greater components would not fit into 64 bits for long parts.
GREATEST = 1 << 25
PARTS = 8
ENTRIES = 16
ROUNDS = 6
CHUNK = 1 << 15
BLOCK = 256
KEY_BITS = 64


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of the rows of ``points`` along a Hilbert curve through their bounding box.

    The coordinates are turned into a place on the curve by Skilling's method
    (2004), for all points at once. With more than 64 dimensions, the first 64 count.
    """
    points = points[:, :KEY_BITS]
    n, dims = points.shape
    if not dims or not n:
        return np.arange(n)
    bits = min(16, KEY_BITS // dims)
    low = points.min(axis=0)
    x = ((points - low) * ((1 << bits) - 1) // np.maximum(1, points.max(axis=0) - low)).T.astype(np.uint64)
    for level in reversed(range(1, bits)):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in x:
            high = (axis & bit) != 0
            swapped = np.where(high, np.uint64(0), (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros(n, dtype=np.uint64)
    for level in range(1, bits):
        flip ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros(n, dtype=np.uint64)
    for level in reversed(range(bits)):
        for axis in x:
            key = key << np.uint64(1) | (axis >> np.uint64(level) & np.uint64(1))
    return np.argsort(key, kind="stable")


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each point, the first of equally near ones, and its squared distance."""
    far = np.zeros((len(entries), len(points)), dtype=np.int64)
    for own, other in zip(points.T, entries.T, strict=True):
        apart = own - other[:, None]
        far += apart * apart
    best = far.argmin(axis=0)
    return best, far[best, np.arange(len(points))]


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box and entry, whether the entry can be the nearest of a point in the box."""
    least, most = (np.zeros((len(low), len(entries)), dtype=np.int64) for _ in range(2))
    for a, b, e in zip(low.T[:, :, None], high.T[:, :, None], entries.T, strict=True):
        outside = np.maximum(np.maximum(a - e, e - b), 0)
        least += outside * outside
        most += np.maximum(abs(a - e), abs(b - e)) ** 2
    return least <= most.min(axis=1, keepdims=True)


class Blocks:
    """One part of a chunk's vectors: ``order`` leads from its sorted points back to the vectors."""

    def __init__(self, points: np.ndarray, order: np.ndarray):
        self.points, self.order = points.astype(np.int64), order
        self.starts = np.arange(0, len(points), BLOCK)
        self.low, self.high = (f.reduceat(self.points, self.starts, axis=0) for f in (np.minimum, np.maximum))
        self.sums = np.add.reduceat(self.points, self.starts, axis=0)

    def add_to(self, totals: np.ndarray, entries: np.ndarray) -> None:
        """Add each entry's points and, in the last column, their number to ``totals``."""
        for start, own, total in zip(self.starts, shortlists(self.low, self.high, entries), self.sums, strict=True):
            points, own = self.points[start : start + BLOCK], np.flatnonzero(own)
            if len(own) == 1:
                totals[own[0], :-1] += total
                totals[own[0], -1] += len(points)
                continue
            best, _ = nearest(points, entries[own])
            np.add.at(totals[:, :-1], own[best], points)
            totals[own, -1] += np.bincount(best, minlength=len(own))

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector and its squared distance, in the vectors' own order."""
        code, error = (np.empty(len(self.points), dtype=np.int64) for _ in range(2))
        for start, own in zip(self.starts, shortlists(self.low, self.high, entries), strict=True):
            own, at = np.flatnonzero(own), self.order[start : start + BLOCK]
            best, error[at] = nearest(self.points[start : start + BLOCK], entries[own])
            code[at] = own[best]
        return code, error


def whole_numbers(vector: str | Column) -> Column:
    """Components in steps of 1 / ``SCALE``, rounded down; those beyond 8192 count as 8192."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(GREATEST))), F.lit(float(-GREATEST)))).cast("int"))


def _lay_out(parts: int, chunk: int):
    def write(vectors: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(vectors)
        n = table.num_rows
        numbers = table.column("numbers").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, parts, -1)
        points, orders = [], []
        for part in numbers.transpose(1, 0, 2):
            orders.append(hilbert_order(part.astype(np.int64)).astype("<i4"))
            points.append(part[orders[-1]].astype("<i4"))
        columns = [[table.column(c).to_pylist()] for c in ("vec_id", "label")] + [[b"".join(map(np.ndarray.tobytes, x))] for x in (orders, points)]
        kinds = [pa.list_(table.schema.field("vec_id").type), pa.list_(table.schema.field("label").type), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["vec_ids", "labels", "orders", "points"])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, chunk - n))
                batch, n = batch.slice(held[-1].num_rows), n + held[-1].num_rows
                if n == chunk:
                    yield write(held)
                    held, n = [], 0
        if n:
            yield write(held)

    return over


def _read_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, int, list[Blocks]]]:
    """Each chunk with the blocks of its parts."""
    for batch in batches:
        for i in range(batch.num_rows):
            orders = np.frombuffer(batch.column("orders")[i].as_buffer(), dtype="<i4").reshape(parts, -1)
            points = np.frombuffer(batch.column("points")[i].as_buffer(), dtype="<i4").reshape(*orders.shape, -1)
            yield batch, i, [Blocks(p, o) for p, o in zip(points, orders, strict=True)]


def learn_codebooks(chunks: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` of k-means from ``first``; an entry without points stays."""
    codebooks = first
    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
            for *_, blocks in _read_blocks(batches, len(codebooks)):
                for own, part, entries in zip(totals, blocks, codebooks, strict=True):
                    part.add_to(own, entries)
            places = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "total"])

        sums = chunks.select("orders", "points").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
        for place, total in sums.collect():  # a row for each number of the codebooks at most
            totals.flat[place] = total
        count = totals[..., -1:]
        codebooks = np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, chunk: int = CHUNK) -> tuple[DataFrame, np.ndarray]:
    """Codes of the ``embedding`` of each row, and the codebooks (part, entry, component) they refer to.

    Rows: vec_id, label, code (two hexadecimal digits for each part), error
    (squared distance to what the code stands for). Rows whose vector is null
    or has null or non-finite components are left out, and so are those of
    another length than the vector with the smallest id; ``parts`` must divide
    that length. The codebooks start as the vectors with the smallest ids (of
    equal ids, the smaller vector), fewer than ``entries`` (256 at most) if there
    are no more. ``chunk`` vectors are laid out together.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where(finite).select("vec_id", "label", whole_numbers("embedding").alias("numbers"))
    shortest = kept.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(1).select(F.size("numbers")).first()
    length = shortest[0] if shortest else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("numbers") == length)
    first = [r["numbers"] for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).collect()]
    first = np.array(first, dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    chunks = stored(kept.mapInArrow(_lay_out(parts, chunk), f"vec_ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, orders binary, points binary"), "vector_blocks")
    codebooks = learn_codebooks(chunks, first, rounds) if length and first.size else first

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, blocks in _read_blocks(batches, parts):
            found = [part.codes(own) for part, own in zip(blocks, codebooks, strict=True)]
            codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [codes[k : k + 2 * parts] for k in range(0, len(codes), 2 * parts)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_ids")[i].values, batch.column("labels")[i].values, pa.array(codes), pa.array(sum(e for _, e in found))], ["vec_id", "label", "code", "error"])

    return chunks.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all vectors of ``embeddings``.

    Rows: vec_id, code, error, label_error (the errors of all vectors with the
    same label; those without a label count as one), codebooks_sha256.
    """
    coded, codebooks = compress_vectors(read_table(spark, root, "embeddings", EMBEDDINGS_SCHEMA))
    coded = stored(coded, "vector_codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(small_side(errors), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
