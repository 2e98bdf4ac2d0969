"""Near-duplicate groups from SimHash fingerprints, searched with vantage-point trees.

Two fingerprints that differ in few bits differ in at most one bit in some
part of them, when there are enough parts. Each part has a vantage-point tree:
a node splits the fingerprints by their Hamming distance, within that part, to
a vantage point. By the triangle inequality only fingerprints right at the
border can have a partner on the other side, so just these go to both. The
leaves are shards in which all close pairs are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import read_documents, stored, text_function
from lexicount.llm.components import connected_components, join_groups

SHINGLE = 4
MOST_BITS = 4
SEED = 42
SHARD = 2048
# The trees' upper levels are grown from one in 4096 fingerprints, within these limits.
SAMPLE_PART = 12
SAMPLE = (1 << 16, 1 << 20)
PLACED_AT_ONCE = 1 << 18
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = np.arange(8) * 256


def simhash(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; a text without words has 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:], strict=False)], dtype="<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048).reshape(8, 256)
    set_bits = (seen @ _BITS).ravel()
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The SimHash of a text column as a long."""
    return text_function(lambda texts: pa.array(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)), "long")(text)


def parts_of(most_bits: int) -> tuple[list[np.uint64], int]:
    """Masks of the parts, and in how many bits some part of two close fingerprints differs at most."""
    parts = most_bits // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)], most_bits // parts


def split(prints: np.ndarray, mask: np.uint64, near: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves ``prints``; None if that would not make them fewer."""
    vantage = prints[len(prints) // 2]
    distance = np.bitwise_count((prints ^ vantage) & mask).astype(np.int64)
    radius = int(np.median(distance)) - 1
    if not 0 < (distance <= radius).sum() or (distance > radius - near).sum() > 0.9 * len(prints):
        return None
    return vantage, radius


def sides(prints: np.ndarray, vantage: np.uint64, radius: int, mask: np.uint64, near: int) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints belong inside, and which outside or right at the border."""
    distance = np.bitwise_count((prints ^ vantage) & mask).astype(np.int64)
    return distance <= radius, distance > radius - near


def grow(prints: np.ndarray, mask: np.uint64, near: int, shard: float) -> tuple | None:
    """A tree whose leaves (None) hold at most ``shard`` of ``prints`` where they can be split."""
    found = split(prints, mask, near) if len(prints) > max(shard, 8) else None
    if found is None:
        return None
    return *found, *(grow(prints[side], mask, near, shard) for side in sides(prints, *found, mask, near))


def shards(prints: np.ndarray, at: np.ndarray, tree: tuple | None, mask: np.uint64, near: int, number: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The shards of a tree with the places of the fingerprints that belong to them."""
    if tree is None:
        yield number, at
        return
    for side, below, child in zip(sides(prints[at], *tree[:2], mask, near), tree[2:], (0, 1), strict=True):
        yield from shards(prints, at[side], below, mask, near, 2 * number + child)


def link_close(prints: np.ndarray, mask: np.uint64, near: int, most_bits: int) -> np.ndarray:
    """For each fingerprint the place of the first one in its group, where all pairs within ``most_bits`` are linked."""
    roots = np.arange(len(prints))
    for _, at in shards(prints, roots.copy(), grow(prints, mask, near, SHARD), mask, near):
        own = prints[at]
        distance = np.bitwise_count(own ^ own[:1]).astype(np.int64)
        order = np.argsort(distance, kind="stable")
        at, own, distance = at[order], own[order], distance[order]
        for start in range(0, len(own), 256):
            # The triangle bound again: partners are about as far from the first fingerprint.
            stop = np.searchsorted(distance, distance[min(start + 255, len(own) - 1)] + most_bits, side="right")
            a, b = np.nonzero(np.bitwise_count(own[start : start + 256, None] ^ own[None, start:stop]) <= most_bits)
            join_groups(roots, at[start + a[a < b]], at[start + b[a < b]])
    return roots


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of several batches together, as placing few takes nearly as long as placing many."""
    held = []
    for batch in batches:
        held.append(batch.column("fingerprint").to_numpy().view(np.uint64))
        if sum(map(len, held)) >= PLACED_AT_ONCE:
            yield np.concatenate(held)
            held = []
    if sum(map(len, held)):
        yield np.concatenate(held)


def close_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``node`` and ``root`` for every distinct long in ``fingerprint`` that is linked with a smaller one.

    The trees' upper levels are grown from a sample of bounded size; every
    fingerprint is placed in them, and shards that are still too large are
    split further where they are searched.
    """
    n = prints.count()
    size = min(max(n >> SAMPLE_PART, SAMPLE[0]), SAMPLE[1])
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < min(1.0, size / max(1, n)) * (1 << 30))
    sample = np.sort(drawn.toPandas()["fingerprint"].to_numpy(dtype=np.int64)).view(np.uint64)
    sample = np.random.default_rng(SEED).permutation(sample)
    masks, near = parts_of(most_bits)
    trees = [grow(sample, mask, near, SHARD * len(sample) / max(1, n)) for mask in masks]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _gathered(batches):
            for part, (mask, tree) in enumerate(zip(masks, trees, strict=True)):
                found = [(shard, at) for shard, at in shards(own, np.arange(len(own)), tree, mask, near) if len(at)]
                at = np.concatenate([at for _, at in found])
                names = np.repeat(np.arange(len(found), dtype=np.int32), [len(at) for _, at in found])
                names = pa.DictionaryArray.from_arrays(names, pa.array([str(shard) for shard, _ in found])).dictionary_decode()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), part, dtype=np.int32)), names, pa.array(own[at].view(np.int64))], ["part", "shard", "fingerprint"])

    def link(table: pa.Table) -> pa.Table:
        own = np.sort(table.column("fingerprint").to_numpy())
        roots = link_close(own.view(np.uint64), masks[table.column("part")[0].as_py()], near, most_bits)
        linked = np.flatnonzero(roots != np.arange(len(own)))
        return pa.table({"a": own[linked], "b": own[roots[linked]]})

    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, n >> 20)  # the table of distinct fingerprints may lie in few files
    placed = prints.select("fingerprint").repartition(tasks).mapInArrow(place, "part int, shard string, fingerprint long")
    return connected_components(placed.groupBy("part", "shard").applyInArrow(link, "a long, b long"))


def group_fingerprints(rows: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``rows`` (doc_id, fingerprint) with ``component_id``, the smallest doc_id that links lead to.

    ``rows`` are read several times. Null ids count only in a group without others.
    """
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    rooted = prints.join(close_groups(prints, most_bits).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint")


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document.

    Rows: doc_id, fingerprint (16 hexadecimal digits), component_id. One row
    per input row; null and empty texts have fingerprint zero and form a group
    with any others close to it.
    """
    docs = read_documents(spark, root, "doc_id", "text")
    grouped = group_fingerprints(stored(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "simhashes"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, with its columns as they are."""
    marked = docs.select(F.struct("*").alias("row"), "doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint"))
    numbered = stored(marked.withColumn("number", F.monotonically_increasing_id()), "numbered_documents")
    grouped = group_fingerprints(numbered.select("doc_id", "fingerprint", "number"), most_bits)
    first = grouped.groupBy("component_id", "doc_id").agg(F.min("number").alias("number")).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return numbered.join(first.select("number"), "number", "left_semi").select("row.*")
