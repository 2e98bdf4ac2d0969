"""Toxicity scores from boosted trees over a few dense features.

A lexicon is learned first: words and word beginnings that occur in far more
toxic than clean documents, each with its log-odds as evidence. A document is
then described by how densely such terms occur, how often one stands near a
second-person pronoun, and by its capitals, punctuation and disguised
spellings. Gradient-boosted trees score these features, and an isotonic fit on
rows that the trees have not seen turns the scores into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import bounded_sample, fold, read_documents, read_labels, text_function
from lexicount.operators.joins import small_side
from lexicount.session import cut_lineage

WORD = re.compile(r"[^\W_]+")
# Letters with digits or signs between them, as in "st*pid" or "1d10t".
DISGUISED = re.compile(r"[^\W_]*[^\W\d_][\d@$*!]+[^\W\d_][^\W_]*|\d[^\W\d_]+\d+[^\W_]*")
# Every disguised spelling has a letter before a digit or sign.
MARKED = re.compile(r"[^\W\d_][\d@$*!]")
PLAIN = str.maketrans("013457@$!", "oieastasi")
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
NEAR = 5
BEGINNINGS = range(3, 7)
LEAST_SIGNIFICANCE = 15.0
REMEMBERED = 500_000


class Evidence(dict):
    """Word -> evidence: positive for lexicon terms, -1 for second-person pronouns, else 0. Remembers what it has worked out."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        found = max((self.lexicon.get(t, 0.0) for t in terms(word)), default=0.0)
        self[word] = value = found or -1.0 * (word in SECOND_PERSON)
        return value


def terms(word: str) -> list[str]:
    """A word and its beginnings; the beginnings carry a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if n < len(word))]


def features(text: bytes | None, evidence: Evidence) -> list[float]:
    """The dense features of one text; all zero for a null or empty one."""
    text = text or b""
    plain = text.decode("utf-8", "replace").lower()
    words = WORD.findall(plain)
    disguised = DISGUISED.findall(plain) if MARKED.search(plain) else []
    values = np.fromiter(map(evidence.__getitem__, words), dtype=float, count=len(words))
    hits, you = np.flatnonzero(values > 0), np.flatnonzero(values < 0)
    uncovered = [e for w in disguised if (e := evidence[w.translate(PLAIN)]) > 0]
    near = 0
    if len(hits) and len(you):
        after = np.searchsorted(you, hits)
        near = (np.minimum(abs(you[np.minimum(after, len(you) - 1)] - hits), abs(you[np.maximum(after - 1, 0)] - hits)) <= NEAR).sum()
    letters = np.frombuffer(text, dtype=np.uint8)
    n, found = max(1, len(words)), len(hits) + len(uncovered)
    return [
        found / n,
        math.log1p(found),
        max(values.max(initial=0.0), *uncovered, 0.0),
        (values[hits].sum() + sum(uncovered)) / n,
        near / max(1, len(hits)),
        ((letters >= 65) & (letters <= 90)).sum() / max(1, len(letters)),
        (plain.count("!") + plain.count("?")) / n,
        sum(map(plain.count, "#$%&*|@")) / n,
        len(disguised) / n,
        math.log1p(len(words)),
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label and half each term occurs."""
    for batch in batches:
        counts: Counter = Counter()
        for text, toxic, half in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "half")), strict=True):
            words = set(WORD.findall(text.lower()))
            counts.update((term, toxic, half) for term in {t for w in words for t in terms(w)} | {""})
        keys = list(zip(*counts, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_pydict({"term": pa.array(keys[0], pa.string()), "toxic": pa.array(keys[1], pa.int32()), "half": pa.array(keys[2], pa.int32()), "n": pa.array(counts.values(), pa.int64())})


def _stands_out(toxic: str, clean: str, sizes: tuple[int, int]) -> Column:
    """The test of ``_lexicon`` for counts in two columns."""
    share = sizes[0] / max(1, sum(sizes))
    t, c = F.col(toxic), F.col(clean)
    both = F.greatest(t + c, F.lit(1))
    gain = t * F.log(F.greatest(t, F.lit(1)) / both / max(share, 1e-9)) + c * F.log(F.greatest(c, F.lit(1)) / both / max(1 - share, 1e-9))
    return (t > share * both) & (2 * gain >= LEAST_SIGNIFICANCE)


def _lexicon(rows: list, sizes: tuple[int, int]) -> dict[str, float]:
    """Terms whose share of toxic texts is higher beyond chance, by a likelihood-ratio test."""
    toxic, clean = sizes
    share, out = toxic / max(1, toxic + clean), {}
    for term, t, c in rows:
        if t and t / (t + c) > share:
            gain = t * math.log(t / (t + c) / share) + (c and c * math.log(c / (t + c) / (1 - share)))
            if 2 * gain >= LEAST_SIGNIFICANCE:
                out[term] = math.log((t + 0.5) / (toxic + 1) * (clean + 1) / (c + 0.5))
    return {k: v for k, v in out.items() if v > 0}


@dataclass(frozen=True)
class ToxicityModel:
    """Without trees (no labelled rows of both kinds) every score is ``prior``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def _feature_function(lexicon: Broadcast):
    """A column function from texts to feature arrays; what it works out about words lasts for the task."""
    held: list[Evidence] = []

    def over(texts: list[bytes | None]) -> pa.Array:
        if not held:
            held.append(Evidence(lexicon.value))
        return pa.array([features(t, held[0]) for t in texts], pa.list_(pa.float64()))

    return text_function(over, "array<double>")


def _with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return docs.withColumn("features", array_to_vector(_feature_function(shared)("text")))


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents_per_label: int = 8000) -> ToxicityModel:
    """Learn from the texts of ``docs`` and ``toxic`` (0 or 1) of ``labels`` with the same ``doc_id``; rows with a null are left out.

    The model is fitted on a sample of about ``documents_per_label`` rows of
    each label, weighted to stand for all. A row's training features come from
    a lexicon learned on the other half of the rows, so the trees see how much
    the lexicon is worth on new text. Rows are chosen before they meet their
    texts, so no other text is shuffled.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1))
    chosen = bounded_sample(known, "toxic", "doc_id", documents_per_label, texts.select("doc_id").join(known, "doc_id"))
    half = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("half")), F.lit(2)).cast("int")
    sample = cut_lineage(texts.join(small_side(chosen), "doc_id").withColumn("half", half))
    counted = sample.select("text", "toxic", "half").mapInArrow(_count_terms, "term string, toxic int, half int, n long")
    own = lambda toxic, half: F.sum(F.when((F.col("toxic") == toxic) & (F.col("half") == half), F.col("n")).otherwise(0))
    table = counted.groupBy("term").agg(own(1, 0).alias("t0"), own(0, 0).alias("c0"), own(1, 1).alias("t1"), own(0, 1).alias("c1"))
    sizes = {(r["toxic"], r["half"]): (r["n"], r["w"]) for r in sample.groupBy("toxic", "half").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()}
    n = lambda toxic, *halves: sum(sizes.get((toxic, h), (0, 0))[0] for h in halves)
    # The sample is bounded, and so are the terms that stand out in it or in a half.
    table = table.withColumn("t", F.expr("t0 + t1")).withColumn("c", F.expr("c0 + c1")).where("term != '' and t >= 3 and t > c / 10")
    known = table.where(_stands_out("t", "c", (n(1, 0, 1), n(0, 0, 1))) | _stands_out("t0", "c0", (n(1, 0), n(0, 0))) | _stands_out("t1", "c1", (n(1, 1), n(0, 1))))
    rows = [tuple(r) for r in known.select("term", "t0", "c0", "t1", "c1").collect()]
    weight = [sum(sizes.get((t, h), (0, 0))[1] for h in (0, 1)) for t in (0, 1)]
    prior = weight[1] / max(1.0, sum(weight))
    lexicon = _lexicon([(w, t0 + t1, c0 + c1) for w, t0, c0, t1, c1 in rows], (n(1, 0, 1), n(0, 0, 1)))
    if not all(weight):
        return ToxicityModel(lexicon, None, None, prior)
    other = [_lexicon([(r[0], r[3], r[4]) for r in rows], (n(1, 1), n(0, 1))), _lexicon([(r[0], r[1], r[2]) for r in rows], (n(1, 0), n(0, 0)))]
    part = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("part")), F.lit(4))
    halves = [_with_features(sample.where(F.col("half") == i), lexicon) for i, lexicon in enumerate(other)]
    rows = halves[0].unionByName(halves[1]).select("features", F.col("toxic").cast("double").alias("label"), "weight", part.alias("part"))
    rows = cut_lineage(rows.repartition(docs.sparkSession.sparkContext.defaultParallelism))  # few and small: every pass of the fit should be short
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, weightCol="weight", seed=7).fit(rows.where("part != 0"))
    seen = _raw_score(trees, rows.where("part = 0"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated", weightCol="weight").fit(seen) if seen.agg(F.countDistinct("label")).first()[0] == 2 else None
    return ToxicityModel(lexicon, trees, calibration, prior)


def _raw_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` as a struct ``row``, with ``score`` from 0 to 1.

    Null and empty texts are scored as texts without words.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    if model.trees is None:
        return rows.select("row", F.lit(model.prior).alias("score"))
    scored = _raw_score(model.trees, _with_features(rows, model.lexicon))
    if model.calibration is None:
        return scored.select("row", F.col("raw").alias("score"))
    return model.calibration.transform(scored).select("row", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "calibrated")).alias("score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones.

    Rows: doc_id, held_out (true for the fifth that nothing was learned from),
    score, predicted (1 from a score of 0.5). One row per input row.
    """
    train = read_documents(spark, root, "doc_id", "text").where(fold("doc_id", 5) != 0)
    model = learn_toxicity(train, read_labels(spark, root))
    scored = score_toxicity(read_documents(spark, root, "doc_id", "text"), model)
    return scored.select("row.doc_id", (fold("row.doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are."""
    model = learn_toxicity(docs, labels)
    return score_toxicity(docs, model).where(F.col("score") < threshold).select("row.*")
