"""Scores of texts under a class-based bigram model.

Exchange clustering puts words into classes so that neighbouring classes
predict each other best. A text's probability is that of its class sequence
times that of each word within its class. Every word seen ``LEAST_SEEN`` times
in the training texts is clustered by itself. Rarer and unseen words are
clustered by their ending, so that they have a class, too.

The clusters start from the exchange of the most frequent words and of the
endings of all others. Then every word moves by its own neighbours: tasks count
the classes before and after each word, and each part of the vocabulary is
moved by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import fold, read_documents, stored, text_function

LEAST_SEEN = 10
LEAST_UNITS = 500
LONGEST_ENDING = 3
SWEEPS = 4
MOVES = 2
REMEMBERED = 500_000
# Words that one task moves, and neighbours or words that a task gathers before it adds them up.
PART = 4096
GATHERED = 1 << 23
END = 0


def n_classes(n_words: int) -> int:
    """Three times the cube root of the number of clustered words."""
    return max(2, round(3 * n_words ** (1 / 3)))


class Keys(dict):
    """Word -> 39 bits of its hash and its last three bytes; remembers what it has looked up."""

    def __missing__(self, word: bytes) -> int:
        key = xxhash.xxh64_intdigest(word) >> 25 << 24 | int.from_bytes(word[-LONGEST_ENDING:], "big")
        if len(self) < REMEMBERED:
            self[word] = key
        return key


def read_words(docs: DataFrame) -> DataFrame:
    """``docs`` with the keys of their words instead of their text."""
    held: list[Keys] = []

    def read(texts: list[bytes | None]) -> pa.Array:
        if not held:
            held.append(Keys())
        return pa.array([np.array(list(map(held[0].__getitem__, (t or b"").lower().split())), dtype="<i8").tobytes() for t in texts], pa.binary())

    return docs.withColumn("keys", text_function(read, "binary")("text")).drop("text")


def _flat(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _gathered(arrays: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values in order and how often each occurs, for about ``GATHERED`` values at a time."""
    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size >= GATHERED:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def count_words(words: DataFrame) -> DataFrame:
    """How often each word occurs: key, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _gathered(_flat(b.column("keys"), "<i8") for b in batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return words.select("keys").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _suffix(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & ((1 << 8 * length) - 1)


@dataclass(frozen=True)
class Inventory:
    """Numbers for clustered words, by descending count, and then for endings, which stand for all other words.

    Number 0 is the end of a text. ``keys`` is in order, and ``number`` has the
    words' numbers. ``endings`` has, for each length from 0, the endings in
    order and their numbers. ``counts`` is by number.
    """

    keys: np.ndarray
    number: np.ndarray
    endings: list[tuple[np.ndarray, np.ndarray]]
    counts: np.ndarray

    @property
    def first_ending(self) -> int:
        return 1 + len(self.keys)

    def ending_of(self, keys: np.ndarray) -> np.ndarray:
        """The number of the longest known ending of each word."""
        out = np.full(len(keys), self.first_ending)
        for length, (endings, number) in enumerate(self.endings):
            if length and len(endings):
                own = _suffix(keys, length)
                at = np.minimum(np.searchsorted(endings, own), len(endings) - 1)
                out = np.where(endings[at] == own, number[at], out)
        return out

    def numbers_of(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)
        out = np.empty(len(keys), dtype=np.int64)
        out[known] = self.number[at[known]]
        out[~known] = self.ending_of(keys[~known])
        return out


def take_inventory(counts: DataFrame, n_texts: int) -> Inventory:
    """Number all words seen often enough, and the endings that most of the others have."""
    column = lambda table, name: table.column(name).to_numpy().astype(np.int64)
    often = counts.where(F.col("n") >= LEAST_SEEN).toArrow()
    keys, n = column(often, "key"), column(often, "n")
    order = np.lexsort((keys, -n))
    keys, n = keys[order], n[order]
    rare = counts.where(F.col("n") < LEAST_SEEN).groupBy(F.col("key").bitwiseAND((1 << 8 * LONGEST_ENDING) - 1).alias("ending")).agg(F.sum("n").alias("n")).toArrow()
    rare, n_rare = column(rare, "ending"), column(rare, "n")
    found = []
    for length in range(1, LONGEST_ENDING + 1):
        endings, at = np.unique(_suffix(rare, length), return_inverse=True)
        found += [(-int(c), length, int(e)) for e, c in zip(endings, np.bincount(at, weights=n_rare, minlength=len(endings)), strict=True)]
    chosen = sorted(found)[: max(LEAST_UNITS, 3 * n_classes(len(keys)))]
    endings = [(np.zeros(1, dtype=np.int64), np.array([1 + len(keys)]))]
    for length in range(1, LONGEST_ENDING + 1):
        own = sorted((e, 2 + len(keys) + i) for i, (_, k, e) in enumerate(chosen) if k == length)
        endings.append((np.array([e for e, _ in own], dtype=np.int64), np.array([i for _, i in own], dtype=np.int64)))
    in_order = np.argsort(keys)
    inventory = Inventory(keys[in_order], 1 + in_order, endings, np.zeros(0))
    by_ending = np.bincount(inventory.ending_of(rare) - inventory.first_ending, weights=n_rare, minlength=1 + len(chosen))
    return Inventory(inventory.keys, inventory.number, endings, np.concatenate(([n_texts], n, by_ending)))


def number_words(words: DataFrame, inventory: Inventory) -> DataFrame:
    """``words`` with ``numbers`` (unsigned 32-bit, with the end) and ``rare``, the keys of words that have no number of their own."""
    shared = words.sparkSession.sparkContext.broadcast(inventory)

    def number(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        keys = np.frombuffer(b"".join(texts), dtype="<i8")
        numbers = shared.value.numbers_of(keys)
        ends = np.cumsum([len(t) // 8 for t in texts])
        rare = numbers >= shared.value.first_ending
        offsets = np.concatenate(([0], np.cumsum(rare)))[np.concatenate(([0], ends))]
        data = np.insert(numbers, ends, END).astype("<u4").tobytes()
        borders = 4 * np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
        own = pa.array([data[a:b] for a, b in zip(borders, borders[1:], strict=False)], pa.binary())
        return pa.StructArray.from_arrays([own, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[rare]))], ["numbers", "rare"])

    found = F.arrow_udf(number, "struct<numbers: binary, rare: array<bigint>>").asNondeterministic()
    return words.withColumn("read", found("keys")).drop("keys").select("*", "read.*").drop("read")


def exchange(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, given how often one unit follows another.

    Each unit in turn moves to the class where it raises the likelihood of the
    class bigrams most, until none moves or ``sweeps`` are over.
    """
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    counts = pairs.sum(axis=0)
    order = np.argsort(-counts, kind="stable")
    own = np.empty(len(pairs), dtype=np.int64)
    own[order] = np.arange(len(pairs)) % classes
    by_class = np.zeros((classes, classes))
    np.add.at(by_class, (own[:, None], own[None, :]), pairs)
    for _ in range(sweeps):
        moved = False
        for u in order[counts[order] > 0].tolist():
            after = np.bincount(own, weights=pairs[u], minlength=classes)
            before = np.bincount(own, weights=pairs[:, u], minlength=classes)
            itself, old = pairs[u, u], own[u]
            after[old] -= itself
            before[old] -= itself
            by_class[old] -= after
            by_class[:, old] -= before
            by_class[old, old] -= itself
            now = entropy(by_class)
            rows, columns = entropy(by_class + after) - now, entropy(by_class + before[:, None]) - now
            gain = rows.sum(axis=1) - rows.diagonal() + columns.sum(axis=0) - columns.diagonal()
            gain += entropy(by_class.diagonal() + after + before + itself) - now.diagonal()
            for sums, more in ((by_class.sum(axis=1), after.sum() + itself), (by_class.sum(axis=0), before.sum() + itself)):
                gain -= entropy(sums + more) - entropy(sums)
            new = int(gain.argmax())
            own[u], moved = new, moved or new != old
            by_class[new] += after
            by_class[:, new] += before
            by_class[new, new] += itself
        if not moved:
            break
    return own


def count_pairs(numbers: DataFrame, group: np.ndarray, groups: int) -> np.ndarray:
    """How often a word of one group follows a word of another; ``group`` is by number."""
    shared = numbers.sparkSession.sparkContext.broadcast(group)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(groups * groups, dtype=np.int64)
        for batch in batches:
            own = shared.value[_flat(batch.column("numbers"), "<u4")].astype(np.int64)
            # Every text has its end, so what stands before a text is an end as well.
            total += np.bincount(np.concatenate((shared.value[[END]], own[:-1])) * groups + own, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])

    cells = numbers.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(groups * groups)
    total[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return total.reshape(groups, groups)


def best_classes(before: np.ndarray, after: np.ndarray, own: np.ndarray, by_class: np.ndarray) -> np.ndarray:
    """The class of each word that makes its neighbours' classes most likely, when the other words stay.

    ``before`` and ``after`` have a row for each word: how often each class
    stands next to it. A word's own share is taken out of its present class.
    """
    log = lambda x: np.log(np.maximum(x, 0.5))
    n, rows, columns = before.sum(axis=1), by_class.sum(axis=1), by_class.sum(axis=0)
    gain = before @ log(by_class) + after @ log(by_class).T - n[:, None] * (log(rows) + log(columns))
    stay = (before * log(by_class.T[own] - before)).sum(axis=1) + (after * log(by_class[own] - after)).sum(axis=1)
    gain[np.arange(len(own)), own] = stay - n * (log(rows[own] - n) + log(columns[own] - n))
    return np.where(n > 0, gain.argmax(axis=1), own)


def move_words(numbers: DataFrame, own: np.ndarray, by_class: np.ndarray) -> np.ndarray:
    """Every word's best class, given the present classes ``own`` of all words."""
    classes, parts = len(by_class), -(-len(own) // PART)
    width = PART * 2 * classes
    shared = numbers.sparkSession.sparkContext.broadcast((own, by_class))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = shared.value

        def cells(batch: pa.RecordBatch) -> np.ndarray:
            word = _flat(batch.column("numbers"), "<u4").astype(np.int64)
            last = np.concatenate(([END], word[:-1]))
            row = lambda w: w % parts * width + w // parts * (2 * classes)
            return np.concatenate((row(word) + own[last], row(last) + classes + own[word]))

        for cell, n in _gathered(map(cells, batches)):
            borders = np.searchsorted(cell, np.arange(parts + 1) * width)
            some = np.flatnonzero(np.diff(borders))
            pieces = [(cell[borders[p] : borders[p + 1]] - p * width, n[borders[p] : borders[p + 1]]) for p in some]
            columns = [pa.array([piece[i].astype("<u4").tobytes() for piece in pieces], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(some), *columns], ["part", "cells", "n"])

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, by_class = shared.value
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = sums.setdefault(part, np.zeros(width, dtype=np.float32))
                total[np.frombuffer(cells, dtype="<u4")] += np.frombuffer(n, dtype="<u4")
        for part, total in sums.items():
            present = own[part::parts]
            total = total.reshape(PART, 2 * classes)[: len(present)].astype(float)
            new = best_classes(total[:, :classes], total[:, classes:], present, by_class)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([new.astype("<i8").tobytes()], pa.binary())], ["part", "own"])

    counted = numbers.mapInArrow(neighbours, "part long, cells binary, n binary").repartition(parts, "part")
    out = own.copy()
    for row in counted.mapInArrow(move, "part long, own binary").collect():
        out[row["part"] :: parts] = np.frombuffer(row["own"], dtype="<i8")
    return out


def likelihood(by_class: np.ndarray) -> float:
    """What the classes add to the log-likelihood of the training texts."""
    entropy = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return entropy(by_class) - entropy(by_class.sum(axis=0)) - entropy(by_class.sum(axis=1))


def cluster(numbers: DataFrame, inventory: Inventory) -> tuple[np.ndarray, np.ndarray]:
    """The class of each number, and how often one class follows another."""
    n_words = len(inventory.keys)
    classes = n_classes(n_words)
    alone = min(n_words, max(LEAST_UNITS, 3 * classes))
    start = np.arange(len(inventory.counts)) - (n_words - alone)
    start[: 1 + alone] = np.arange(1 + alone)
    by_number = np.empty(n_words, dtype=np.int64)
    by_number[inventory.number - 1] = inventory.keys
    start[1 + alone : 1 + n_words] = inventory.ending_of(by_number[alone:]) - (n_words - alone)
    own = exchange(count_pairs(numbers, start, int(start.max()) + 1), classes)[start]
    by_class = count_pairs(numbers, own, classes)
    for _ in range(MOVES):
        moved = move_words(numbers, own, by_class)
        counted = count_pairs(numbers, moved, classes)
        if likelihood(counted) <= likelihood(by_class):
            break
        own, by_class = moved, counted
    return own, by_class


@dataclass(frozen=True)
class ClassModel:
    """By number: ``own`` class, log10 probability of a ``word`` within it, and ``counts``, 0 for endings; ``follows`` is by class.

    A rare word's probability lacks its own count.
    """

    own: np.ndarray
    follows: np.ndarray
    word: np.ndarray
    counts: np.ndarray


def learn_classes(numbers: DataFrame, inventory: Inventory) -> ClassModel:
    """Cluster the words of all training texts, and estimate the probabilities."""
    own, by_class = cluster(numbers, inventory)
    classes, counts, endings = len(by_class), inventory.counts, inventory.first_ending
    class_counts = by_class.sum(axis=0)
    overall = (class_counts + 1) / (class_counts.sum() + classes)
    transitions = (by_class + classes * overall) / (by_class.sum(axis=1, keepdims=True) + classes)
    word = (counts + 1) / (class_counts + np.bincount(own, minlength=classes))[own]
    # One count more than an ending has stands for all of its words that were never seen.
    word[endings:] /= counts[endings:] + 1
    return ClassModel(own, np.log10(transitions), np.log10(word), np.where(np.arange(len(counts)) < endings, counts, 0))


def _known_rare_words(read: DataFrame, counts: DataFrame) -> DataFrame:
    """For each text: its known rare words, and their summed log10 counts with and without one added."""
    rare = read.select("row", F.explode("rare").alias("key")).join(counts.where(F.col("n") < LEAST_SEEN), "key")
    return rare.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10("n")).alias("plain"), F.sum(F.log10(F.col("n") + 1)).alias("added"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, held_out) that are not held out, and score all of them.

    Adds n_tokens, n_known, train_tokens, base_score (independent words, one
    added to every count) and score. Words are lower-cased (A-Z), and each text
    has an end, counted as a token. A null text counts as empty.
    """
    words = stored(read_words(docs).withColumn("row", F.monotonically_increasing_id()), "words")
    training = words.where(~F.col("held_out"))
    counts = stored(count_words(training), "word_counts")
    inventory = take_inventory(counts, training.count())
    read = stored(number_words(words, inventory), "numbered_words")
    model = learn_classes(read.where(~F.col("held_out")).select("numbers"), inventory)
    tokens, distinct = int(inventory.counts.sum()), counts.count() + int(inventory.counts[END] > 0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model, texts = shared.value, texts.to_pylist()
        own = np.frombuffer(b"".join(texts), dtype="<u4")
        sizes = np.array([len(t) // 4 for t in texts], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        seen, classes = model.counts[own], model.own[own]
        plain = model.follows[np.concatenate((model.own[[END]], classes[:-1])), classes] + model.word[own]
        sums = [np.add.reduceat(x, starts) if len(texts) else x for x in (seen > 0, np.log10(seen + 1), plain)]
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])], ["n_tokens", "known", "added", "plain"])

    scored = read.drop("rare").withColumn("own", F.arrow_udf(score, "struct<n_tokens: bigint, known: bigint, added: double, plain: double>")("numbers")).drop("numbers")
    both = lambda name: F.col(f"own.{name}") + F.coalesce(F.col(name), F.lit(0))
    return scored.join(_known_rare_words(read, counts), "row", "left").select(
        *(c for c in docs.columns if c != "text"),
        "own.n_tokens",
        both("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("added") - F.col("own.n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        both("plain").alias("score"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a model learned from six sevenths of them.

    Rows: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score, score. One row per input row.
    """
    return score_texts(read_documents(spark, root, "doc_id", "text").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out")))
