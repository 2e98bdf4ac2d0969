"""Many keyword searches at once, ranked by BM25, over a stored index.

The index holds each word's documents in blocks of similar weight. For a search,
the best documents of its words give a score that its last hit must reach. From
that follows, for each of its words, the least weight that can still matter, and
blocks below it are passed over. The result is the same as with all documents
scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.operators.ranking import top_k, without_noise
from lexicount.operators.words import Cleaning, kept_words
from lexicount.plans.common import cleaning, stored_counts
from lexicount.sinks.tables import store
from lexicount.sources.tables import read_doc_catalog

SATURATION = 1.2
LENGTH_WEIGHT = 0.75
BLOCK = 1000
LEVELS = 8
BEST = 10


@dataclass(frozen=True)
class SearchIndex:
    """``blocks``: word, most (the greatest weight in it), docs (array of doc and weight). ``words``: word, most, best (its best documents)."""

    blocks: DataFrame
    words: DataFrame


def build_search_index(counts: DataFrame) -> SearchIndex:
    """The BM25 weight of each word in each document of a (doc, word, cnt) table, stored in the shared folder."""
    lengths = store(counts.groupBy("doc").agg(F.sum("cnt").alias("length")), "document_lengths")
    docs, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    frequency = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log1p((docs - F.col("df") + 0.5) / (F.col("df") + 0.5)) * (1 + SATURATION)
    share = F.col("cnt") / (F.col("cnt") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0)))
    weights = counts.join(frequency, "word").join(lengths, "doc").select("word", "doc", "df", share.alias("share"), (rarity * share).alias("weight"))
    weights = store(weights, "word_weights")
    # A word's blocks split its documents by weight, and at random where many weigh about the same.
    part = F.pmod(F.xxhash64("doc"), F.ceil(F.col("df") / BLOCK))
    blocks = weights.groupBy("word", F.floor(F.col("share") * LEVELS).alias("level"), part.alias("part")).agg(
        F.max("weight").alias("most"), F.collect_list(F.struct("doc", "weight")).alias("docs")
    )
    best = top_k(weights, ["word"], BEST, [F.desc("weight"), F.asc("doc")])
    words = best.groupBy("word").agg(F.max("weight").alias("most"), F.collect_list(F.struct("doc", "weight")).alias("best"))
    return SearchIndex(store(blocks.select("word", "most", "docs"), "search_blocks"), store(words, "search_words"))


def search(index: SearchIndex, terms: DataFrame, k: int = 10) -> DataFrame:
    """(search, rank, doc, score): the k best documents for each search of a (search, word) table without repeats."""
    known = terms.join(index.words, "word")
    partial = known.select("search", F.inline("best")).groupBy("search", "doc").agg(F.sum("weight").alias("weight"))
    reached = top_k(partial, ["search"], k, [F.desc("weight")]).where(F.col("rank") == k).select("search", F.col("weight").alias("reached"))
    others = F.sum("most").over(Window.partitionBy("search")) - F.col("most")
    # A little less than reached, so that ties with the last hit stay in.
    known = known.select("search", "word", others.alias("others")).join(reached, "search", "left")
    known = known.select("search", "word", (F.coalesce("reached", F.lit(0.0)) * (1 - 1e-6) - F.col("others")).alias("least"))
    hits = known.join(index.blocks, "word").where("most >= least").select("search", "least", F.inline("docs")).where("weight >= least")
    scores = hits.groupBy("search", "doc").agg(F.sum("weight").alias("score")).withColumn("_key", without_noise("score"))
    return top_k(scores, ["search"], k, [F.desc("_key"), F.asc("doc")]).select("search", "rank", "doc", "score")


def search_terms(searches: DataFrame, how: Cleaning) -> DataFrame:
    """(search, word): the distinct kept words of each search in a one-column table."""
    return kept_words(searches.distinct(), ["search"], how, text="search").distinct()


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each name in the catalog, searched by its words."""
    terms = search_terms(read_doc_catalog(spark, root).select(F.col("doc_name").alias("search")), cleaning(spark, root))
    return search(build_search_index(stored_counts(spark, root)), terms)
