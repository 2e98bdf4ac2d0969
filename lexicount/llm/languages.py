"""Language identification with one filter for all languages.

A Bloom filter usually answers "is this n-gram known?". Here every slot of the
filter holds one bit per language, so the AND of an n-gram's slots names all
languages that contain it in a single lookup. A document's score for a
language is the number of its n-grams whose answer has that language's bit,
corrected for the answers that a filter this full gives by chance.

An n-gram belongs to a language when its rate there is at least a third of its
highest rate over the languages, so common letter groups of one language do
not count for another that has them now and then.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import bounded_sample, fold, read_documents, text_function

SLOTS = 1 << 20
PROBES = 3
LEAST_RATE = 1 / 3
LEAST_COUNT = 3
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` holds a row of bytes per slot, one bit per language; ``chance`` is each language's false-positive rate."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray
    fallback: str


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: bytes) -> np.ndarray:
    """Letter trigrams and, hashed, 4-grams of the lower-cased text; a word's edges count as a letter."""
    points = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), dtype="<u4")
    points = np.concatenate(([0], np.where(_letters()[points], points, 0), [0])).astype(np.uint64)
    points = points[(points != 0) | (np.concatenate(([1], points[:-1])) != 0)]
    if len(points) < 3:
        return np.empty(0, dtype=np.uint64)
    three = (points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:]
    four = (three[:-1] * _MIX) ^ points[3:] | np.uint64(1 << 63)
    return np.concatenate((three[points[1:-1] != 0], four[(points[1:-2] != 0) & (points[2:-1] != 0)]))


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram, one array per probe."""
    mixed = (grams ^ (grams >> np.uint64(31))) * _MIX
    mixed ^= mixed >> np.uint64(29)
    step = (mixed >> np.uint64(40)) | np.uint64(1)
    return [((mixed + np.uint64(i) * step) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, langs = batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            grams = np.concatenate([ngrams(t) for t, own in zip(texts, langs, strict=True) if own == lang])
            values, counts = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(values), pa.string()), "gram": values.view(np.int64), "n": counts.astype(np.int64)})


def learn_languages(docs: DataFrame, key: str = "doc_id", documents_per_language: int = 3000) -> LanguageFilter:
    """Learn the filter from ``text`` and ``lang`` of the given documents.

    About ``documents_per_language`` documents of each language are read
    (all, where there are fewer); rows without text or language are not.
    N-grams that a language has fewer than ``LEAST_COUNT`` times in them say
    nothing about it and are left out.
    What reaches the driver is the filter itself, at most ``SLOTS`` rows for
    every eight languages.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = bounded_sample(labelled, "lang", key, documents_per_language).select("lang", "text")
    counts = sample.mapInArrow(_count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals))
    width = -(-len(languages) // 8) or 1
    slots = np.zeros((SLOTS, width), dtype=np.uint8)
    if languages:
        numbers = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
        sizes = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))])
        per_gram = (
            counts.where(F.col("n") >= LEAST_COUNT)
            .select("gram", numbers[F.col("lang")].alias("number"), (F.col("n") / sizes[F.col("lang")]).alias("rate"))
            .groupBy("gram")
            .agg(F.collect_list(F.struct("number", "rate")).alias("rates"), F.max("rate").alias("most"))
        )
        members = per_gram.select("gram", F.explode("rates").alias("r"), "most").where(F.col("r.rate") >= F.col("most") * LEAST_RATE)
        for row in members.select("gram", "r.number").mapInArrow(_fill, "slot long, part int, bits int").groupBy("slot", "part").agg(F.bit_or("bits").alias("bits")).toArrow().to_batches():
            slot, part, bits = (row.column(i).to_numpy() for i in range(3))
            slots[slot, part] = bits
    counts.unpersist()
    filled = np.unpackbits(slots, axis=1, bitorder="little")[:, : len(languages)].mean(axis=0)
    return LanguageFilter(languages, slots, filled**PROBES, max(languages, key=lambda x: totals[x], default=UNKNOWN))


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots that each language's n-grams set, once per slot and batch."""
    for batch in batches:
        grams, number = batch.column("gram").to_numpy().view(np.uint64), batch.column("number").to_numpy()
        pairs = np.unique(np.concatenate([slot * (number.max(initial=0) + 1) + number for slot in slots_of(grams)]))
        slot, number = np.divmod(pairs, number.max(initial=0) + 1)
        yield pa.RecordBatch.from_pydict({"slot": slot.astype(np.int64), "part": (number // 8).astype(np.int32), "bits": (1 << (number % 8)).astype(np.int32)})


def identify(text: bytes | None, known: LanguageFilter) -> tuple[str, float]:
    """The language of a text and the share of its n-grams that the language explains."""
    grams = ngrams(text) if text else np.empty(0)
    if not len(grams) or not known.languages:
        return UNKNOWN, 0.0
    first, *others = slots_of(grams)
    answers = known.slots[first]
    for slot in others:
        answers &= known.slots[slot]
    if answers.shape[1] == 1 and len(known.languages) <= 8:
        seen = np.bincount(answers[:, 0], minlength=256) @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    else:
        seen = np.unpackbits(answers, axis=1, bitorder="little").sum(axis=0)
    right = (seen[: len(known.languages)] / len(grams) - known.chance) / (1 - known.chance)
    best = int(right.argmax())
    if right[best] <= 0:
        return known.fallback, 0.0
    return known.languages[best], float(min(1.0, right[best]))


def language_of(text: Column, known: LanguageFilter, spark: SparkSession) -> Column:
    """``struct<lang, score>`` of a text column.

    A null text, or one without letters, is ``und`` with score 0. A text with
    letters but no known n-gram gets the most common language and score 0.
    """
    shared = spark.sparkContext.broadcast(known)

    def identify_all(texts: list[bytes | None]) -> pa.Array:
        found = [identify(t, shared.value) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return text_function(identify_all, "struct<lang: string, score: double>")(text)


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Rows: doc_id, held_out (true for the quarter that nothing was learned
    from), lang_pred, score. One row per input row, repeated or not.
    """
    docs = read_documents(spark, root, "doc_id", "text", "lang")
    known = learn_languages(read_documents(spark, root).where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language_of(F.col("text"), known, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_known_languages(docs: DataFrame, least_score: float = 0.2) -> DataFrame:
    """The documents written in a language that the labelled ones show.

    A document goes when it has no letters, or when its best language
    explains less than ``least_score`` of its n-grams. Columns stay as they are.
    """
    known = learn_languages(docs)
    if not known.languages:
        return docs
    found = language_of(F.col("text"), known, docs.sparkSession)
    marked = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return marked.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")
