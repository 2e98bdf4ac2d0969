"""Token files in a canonical, length-limited Huffman code.

The code is made from the counts of all ids in the corpus. A file holds whole
documents in ascending order of their id, each with its ids as one run of
bits. The bit offset of every ``BLOCK``-th id is kept, so a reader decodes all
blocks of many documents side by side through one lookup table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import bound_batches, read_documents, stored
from lexicount.llm.token_ids import text_encoder
from lexicount.session import fresh_folder

BLOCK = 256
LONGEST_CODE = 20
IDS_PER_FILE = 1 << 24
IDS_AT_ONCE = 1 << 20
END_ID = 2


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code in the best prefix code with none over ``longest``, by package-merge. Counts are positive."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    ascending = np.argsort(counts, kind="stable")
    packages, levels = np.empty(0, dtype=np.int64), []
    for _ in range(longest):
        items = np.concatenate((counts[ascending], packages))
        order = np.argsort(items, kind="stable")
        levels.append(order < n)
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for symbols in reversed(levels):
        own = int(symbols[:take].sum())
        lengths[ascending[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """A canonical code: codes ascend with their length, then with the symbol, so the lengths say everything."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = symbols[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        room = 1 << (self.width - lengths)
        self.length = np.zeros(int(symbols.max(initial=0)) + 1, dtype=np.uint64)
        self.code = np.zeros_like(self.length)
        self.length[symbols] = lengths
        self.code[symbols] = (np.cumsum(room) - room) >> (self.width - lengths)
        self.table = np.zeros(1 << self.width, dtype=np.int64)
        entries = np.repeat(symbols << 5 | lengths, room)
        self.table[: len(entries)] = entries

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Each document's bits, starting at a full byte, and the bit offsets of its blocks. ``sizes``: ids of each document."""
        lengths = self.length[ids]
        ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        first = np.concatenate(([0], np.cumsum(sizes)))
        own_bytes = (np.diff(ends[first]) + 7) // 8
        starts = np.concatenate(([0], np.cumsum(own_bytes)))
        at = ends[:-1] + np.repeat(starts[:-1] * 8 - ends[first[:-1]], sizes)
        word = at >> 5
        both = self.code[ids] << (np.uint64(64) - (at & 31).astype(np.uint64) - lengths)
        runs = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(starts[-1] // 4) + 3, dtype=np.uint64)
        if len(ids):
            out[word[runs]] = np.add.reduceat(both >> np.uint64(32), runs)
            out[word[runs] + 1] += np.add.reduceat(both & np.uint64(0xFFFFFFFF), runs)
        data = out.astype(">u4").tobytes()
        return (
            [data[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)],
            [at[a:b:BLOCK] - s * 8 for a, b, s in zip(first[:-1], first[1:], starts[:-1], strict=True)],
        )

    def decode(self, bits: list[bytes], offsets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """The ids of all documents, one after another."""
        data = np.frombuffer(b"".join(bits) + bytes(8), dtype=np.uint8).astype(np.uint32)
        window = (data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]).astype(np.int64)
        starts = np.concatenate(([0], np.cumsum([len(b) for b in bits])[:-1])) * 8
        blocks = [len(o) for o in offsets]
        at = np.concatenate(offsets).astype(np.int64) + np.repeat(starts, blocks)
        within = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(np.repeat(sizes, blocks) - within * BLOCK, BLOCK)
        found = np.empty((int(left.max(initial=0)), len(at)), dtype="<u4")
        last = (len(window) - 1) * 8
        for ids in found:
            np.minimum(at, last, out=at)  # blocks that have ended read on until all have
            entry = self.table[(window[at >> 3] >> (32 - self.width - (at & 7))) & (len(self.table) - 1)]
            ids[:] = entry >> 5
            at += entry & 31
        return found.T[np.arange(len(found)) < left[:, None]]


def _grouped(sizes: Iterable[int]) -> Iterator[slice]:
    """Runs of documents with about ``IDS_AT_ONCE`` ids each."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= IDS_AT_ONCE:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    yield slice(start, None)


def ids_in(data: list[bytes], n_tokens: int) -> np.ndarray:
    """The ids of several documents as numbers; ``n_tokens`` in all tells their width."""
    data = b"".join(data)
    return np.frombuffer(data, dtype="<u4" if len(data) == 4 * n_tokens else "<u2")


def token_ids(docs: DataFrame, tokenizer: str, keeps_space: bool = True, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every text, with ``end_id`` last; a null text has only that.

    Ids are little-endian unsigned integers of 16 bits, or 32 for vocabularies
    that need them. ``seen`` holds, in some rows only, how often each id occurs
    in the rows around it; together they cover all rows once.
    """
    bound_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keeps_space)
        end = np.array([end_id], dtype=encoder.kind).tobytes()
        for batch in batches:
            if batch.num_rows:
                ids = [i + end for i in encoder.encode(batch.column("text").to_pylist())]
                sizes = [len(i) // len(end) for i in ids]
                seen = np.bincount(ids_in(ids, sum(sizes)))
                pairs = np.stack((np.flatnonzero(seen), seen[seen > 0])).astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array([pairs] + [None] * (len(ids) - 1), pa.binary())], ["doc_id", "n_tokens", "ids", "seen"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary, seen binary")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for pairs in batch.column("seen").to_pylist():
            ids, n = np.frombuffer(pairs, dtype="<i8").reshape(2, -1)
            own = np.bincount(ids, n, minlength=len(counts)).astype(np.int64)
            own[: len(counts)] += counts
            counts = own
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts[ids], pa.int64())], ["id", "n"])


def write_token_files(tokens: DataFrame, folder: str, ids_per_file: int = IDS_PER_FILE) -> None:
    """Write the rows of ``token_ids`` as coded files under ``folder``, which must be new.

    Files and rows ascend by document id, nulls first; rows that share an id
    are ordered by their contents. ``tokens`` is read several times.
    """
    spark = tokens.sparkSession
    counts = tokens.select("seen").where(F.col("seen").isNotNull()).mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # a row for each id of the vocabulary at most
    symbols, lengths = counts["id"].to_numpy(dtype=np.int64), code_lengths(counts["n"].to_numpy(dtype=np.int64))
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist(), strict=True)), "id long, length long").coalesce(1).write.parquet(f"{folder}/code")

    parts = int(counts["n"].sum()) // ids_per_file + 1
    bounds = tokens.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    bounds = np.array(bounds[: parts - 1], dtype=np.int64)
    number_of = F.arrow_udf(lambda ids: pa.array(np.searchsorted(bounds, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)), pa.int32()), "int")
    sizes = {r["part"]: r["n"] for r in tokens.groupBy(number_of("doc_id").alias("part")).agg(F.sum("n_tokens").alias("n")).collect()}
    before = np.concatenate(([0], np.cumsum([sizes.get(i, 0) for i in range(parts)]))).tolist()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, lengths)
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for some in _grouped(sizes.tolist()):
                rows = batch.slice(some.start, None if some.stop is None else some.stop - some.start)
                bits, offsets = code.encode(ids_in(rows.column("ids").to_pylist(), int(sizes[some].sum())), sizes[some])
                yield pa.RecordBatch.from_arrays([rows.column("part"), rows.column("doc_id"), rows.column("n_tokens"), pa.array(offsets, pa.list_(pa.int64())), pa.array(bits, pa.binary())], ["part", "doc_id", "n_tokens", "offsets", "bits"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = None
        for batch in batches:
            if batch.num_rows:
                start = before[batch.column("part")[0].as_py()] if start is None else start
                ends = start + np.cumsum(batch.column("n_tokens").to_numpy())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ends - batch.column("n_tokens").to_numpy()), *batch.columns[2:]], ["doc_id", "start", "n_tokens", "offsets", "bits"])
                start = int(ends[-1])

    coded = tokens.select(number_of("doc_id").alias("part"), "doc_id", "n_tokens", "ids").mapInArrow(encode, "part int, doc_id long, n_tokens long, offsets array<long>, bits binary")
    ordered = coded.repartitionById(parts, F.col("part")).sortWithinPartitions("doc_id", "n_tokens", "bits")
    ordered.mapInArrow(number, "doc_id long, start long, n_tokens long, offsets array<long>, bits binary").write.parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``write_token_files``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers)."""
    rows = spark.read.schema("id long, length long").parquet(f"{folder}/code").collect()
    symbols, lengths = (np.array([r[i] for r in rows], dtype=np.int64) for i in range(2))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, lengths)
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for some in _grouped(sizes.tolist()):
                rows = batch.slice(some.start, None if some.stop is None else some.stop - some.start)
                if rows.num_rows:
                    offsets = [o.values.to_numpy() for o in rows.column("offsets")]
                    data = code.decode(rows.column("bits").to_pylist(), offsets, sizes[some]).tobytes()
                    ends = np.cumsum(sizes[some]) * 4
                    ids = [data[e - 4 * n : e] for e, n in zip(ends.tolist(), sizes[some].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema("doc_id long, start long, n_tokens long, offsets array<long>, bits binary").parquet(f"{folder}/documents")
    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of every document as coded files and read them back.

    Rows: doc_id, start (ids of all documents before it), n_tokens (its end id
    included), ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers). ``tokenizers`` is the folder with the vocabulary files, by
    default that in ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_folder(spark, "token_files")
    write_token_files(stored(token_ids(read_documents(spark, root, "doc_id", "text"), tokenizer), "token_ids"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
