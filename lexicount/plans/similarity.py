"""Pairs of documents whose vocabularies nearly coincide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.set_similarity import equal_sets, similar_sets
from lexicount.plans.common import stored_counts
from lexicount.sinks.tables import store

THRESHOLD = 0.8
MIN_WORDS = 10


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pairs (doc_a < doc_b) of documents whose vocabularies nearly coincide."""
    return near_duplicate_pairs(stored_counts(spark, root).select("doc", "word"))


def near_duplicate_pairs(vocab: DataFrame) -> DataFrame:
    """All pairs with a Jaccard similarity of at least ``THRESHOLD`` in a (doc, word) table of distinct words.

    Documents with fewer than ``MIN_WORDS`` words are not compared. One
    document of each vocabulary is compared; the pairs of copies are only made
    at the end, where they are part of the result.
    """
    groups = store(equal_sets(vocab).where(F.col("size") >= MIN_WORDS), "vocabularies")
    firsts = vocab.join(groups.where("doc = first"), "doc", "left_semi")
    links = similar_sets(firsts, firsts, THRESHOLD).where("left <= right").select("left", "right")
    a = groups.select(F.col("doc").alias("a"), F.col("first").alias("left"))
    b = groups.select(F.col("doc").alias("b"), F.col("first").alias("right"))
    pairs = links.join(a, "left").join(b, "right").where((F.col("left") != F.col("right")) | (F.col("a") < F.col("b")))
    return pairs.select(F.least("a", "b").alias("doc_a"), F.greatest("a", "b").alias("doc_b"))
