"""Approximate frequency jobs on Spark's mergeable frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.ranking import top_k
from lexicount.plans.common import words

# Items a sketch tracks; an estimate is then at most N / 4000 above the count.
TRACKED = 10_000
DOCUMENT_TRACKED = 1_000


def frequent_words(occ: DataFrame, share: int = 1000) -> DataFrame:
    """(word, est): the words estimated to hold at least 1 / ``share`` of all occurrences."""
    found = occ.agg(F.expr(f"approx_top_k(word, {2 * share}, {TRACKED})").alias("top"), F.count("word").alias("n"))
    items = found.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") * share >= F.col("n")).select("t.item", "t.count").toDF("word", "est")


def approx_heavy_hitters_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Words holding at least a thousandth of all kept occurrences, with estimated counts."""
    return frequent_words(words(spark, root, keys=()))


def frequent_words_by_document(occ: DataFrame, k: int = 100) -> DataFrame:
    """(doc, rank, word, est): each document's top k words by a sketch of bounded size."""
    found = occ.groupBy("doc").agg(F.expr(f"approx_top_k(word, {k}, {DOCUMENT_TRACKED})").alias("top"))
    items = found.select("doc", F.explode("top").alias("t")).select("doc", F.col("t.item").alias("word"), F.col("t.count").alias("cnt"))
    return top_k(items, ["doc"], k).select("doc", "rank", "word", F.col("cnt").alias("est"))


def approx_top_words_per_document(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Each document's top k words ranked by sketch estimates instead of exact counts."""
    return frequent_words_by_document(words(spark, root), k)
