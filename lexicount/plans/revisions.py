"""Deliveries of revised documents: what they revise, and what changes in the corpus.

A delivery (``revised_lines``) does not say which documents it revises. The
document of the corpus with the most similar vocabulary is taken for the
original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.joins import small_side
from lexicount.operators.set_similarity import equal_sets, similar_sets
from lexicount.plans.common import counts, stored_counts
from lexicount.session import fresh_folder
from lexicount.sinks.tables import store
from lexicount.sinks.versions import last_version, new_version

REVISED = "revised_lines"
SAME_DOCUMENT = 0.7


def similar_documents(new: DataFrame, old: DataFrame, threshold: float = SAME_DOCUMENT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Similar vocabularies of two count tables: (links, members of ``new``, members of ``old``).

    Links (left, right, jaccard) name one document for each distinct
    vocabulary, the first by name; members (doc, first) lead to it.
    """
    groups = [store(equal_sets(c.select("doc", "word")), "vocabularies") for c in (new, old)]
    firsts = [c.select("doc", "word").join(small_side(g.where("doc = first").select("doc")), "doc", "left_semi") for c, g in zip((new, old), groups, strict=True)]
    return similar_sets(*firsts, threshold), *groups


def find_originals(new: DataFrame, old: DataFrame, threshold: float = SAME_DOCUMENT) -> DataFrame:
    """(revised_doc, original, jaccard): the most similar old document of each new one, if similar enough; the first by name among equals."""
    links, members, _ = similar_documents(new, old, threshold)
    best = links.groupBy("left").agg(F.min(F.struct(F.negative("jaccard").alias("far"), F.col("right"))).alias("best"))
    return members.join(best, F.col("first") == F.col("left")).select(
        F.col("doc").alias("revised_doc"), F.col("best.right").alias("original"), F.negative("best.far").alias("jaccard")
    )


def word_changes(new: DataFrame, old: DataFrame, originals: DataFrame) -> DataFrame:
    """(revised_doc, original, word, old_cnt, new_cnt) of every word whose count differs; 0 where it is missing."""
    pairs = small_side(originals.select("revised_doc", "original"))
    before = old.withColumnRenamed("doc", "original").join(pairs, "original").select("revised_doc", "original", "word", F.col("cnt").alias("old_cnt"), F.lit(0).alias("new_cnt"))
    after = new.withColumnRenamed("doc", "revised_doc").join(pairs, "revised_doc").select("revised_doc", "original", "word", F.lit(0).alias("old_cnt"), F.col("cnt").alias("new_cnt"))
    both = before.unionByName(after).groupBy("revised_doc", "original", "word").agg(F.sum("old_cnt").alias("old_cnt"), F.sum("new_cnt").alias("new_cnt"))
    return both.where("old_cnt != new_cnt")


def match_revised_documents(spark: SparkSession, root: str) -> DataFrame:
    """The original of each delivered document, and how many words were added, dropped or changed.

    All changed words are stored with their old and new count. Documents
    without an original have nulls.
    """
    old, new = stored_counts(spark, root), stored_counts(spark, root, REVISED)
    originals = store(find_originals(new, old), "originals")
    changes = store(word_changes(new, old, originals), "word_changes")
    numbers = changes.groupBy("revised_doc").agg(
        F.count_if(F.col("old_cnt") == 0).alias("words_added"),
        F.count_if(F.col("new_cnt") == 0).alias("words_dropped"),
        F.count_if((F.col("old_cnt") > 0) & (F.col("new_cnt") > 0)).alias("words_changed"),
    )
    every = new.select(F.col("doc").alias("revised_doc")).distinct().join(originals, "revised_doc", "left").join(numbers, "revised_doc", "left")
    number = lambda c: F.when(F.col("original").isNotNull(), F.coalesce(c, F.lit(0))).alias(c)
    return every.select("revised_doc", "original", "jaccard", number("words_added"), number("words_dropped"), number("words_changed"))


def apply_delivery(new: DataFrame, old: DataFrame) -> DataFrame:
    """The count table after a delivery: new documents replace those of the same name and those they revise."""
    links, _, members = similar_documents(new, old)
    revised = members.join(links, F.col("first") == F.col("right"), "left_semi").select("doc")
    outdated = small_side(store(revised.unionByName(new.select("doc")).distinct(), "outdated"))
    columns = ["doc", "word", "cnt"]
    return old.join(outdated, "doc", "left_anti").select(*columns).unionByName(new.select(*columns))


def update_count_store(spark: SparkSession, new: DataFrame, path: str) -> None:
    """Apply a delivery to the count table stored at ``path``; applying it again leaves the same rows."""
    apply_delivery(new, spark.read.parquet(last_version(spark, path))).write.parquet(new_version(spark, path))


def apply_revised_delivery(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Bring a stored count table of the corpus up to date with the delivery; each word's numbers before and after.

    The table is kept at ``path``, by default in a new shared folder.
    """
    path = path or fresh_folder(spark, "count_store")
    counts(spark, root).write.parquet(new_version(spark, path))
    before = spark.read.parquet(last_version(spark, path))
    update_count_store(spark, stored_counts(spark, root, REVISED), path)
    after = spark.read.parquet(last_version(spark, path))
    zero = F.lit(0).cast("long")
    rows = before.select("word", F.col("cnt").alias("b"), zero.alias("a")).unionByName(after.select("word", zero.alias("b"), F.col("cnt").alias("a")))
    return rows.groupBy("word").agg(
        F.sum("b").alias("cnt_before"), F.sum("a").alias("cnt_after"), F.count_if(F.col("b") > 0).alias("docs_before"), F.count_if(F.col("a") > 0).alias("docs_after")
    )
