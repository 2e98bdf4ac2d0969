"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, up to a number of times
its own size. The whole copies of its documents that this takes are certain.
For the rest, documents are ranked by the odds of a random number over the odds
of their inclusion probability, and taken in this order until the words are
reached; documents that are too long for what is missing are passed over. Short
documents are included more often than long ones, which makes a mix of more
different texts; the expected words are those that are missing. Only DataFrame
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import read_documents, stored

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Words of a document that is neither favoured for being short nor put back for being long.
MIDDLE_SIZE = 500
RANGES = 4096
DRAWS = 1 << 52
RANK = "struct<value: double, doc_id: bigint, size: bigint>"


def n_words(text: str | Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """A row for each source: source, source_size, target, whole (certain copies), share (of its words to take once more) and lean (mean length score of its words).

    Sources in code-point order, null last, have ``weights`` in turn. Targets
    add up to the size of all sources. A target stops at ``most_copies`` times
    its source's size; what is over goes to the others by weight. That is the
    same as one level of words per weight for all sources below their limit,
    and it is the highest of the levels reached by capping the sources one
    after another, lowest limit for its weight first.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * length_score()).alias("scores"))
    lean = F.when(F.col("source_size") > 0, F.col("scores") / F.col("source_size")).otherwise(0.0)
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    sources = sources.select("source", "source_size", lean.alias("lean"), weight.cast("double").alias("weight"), (F.col("source_size") * most_copies).alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    capped = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leveled = sources.withColumn("level", (F.sum("source_size").over(everything) - capped) / others)
    leveled = leveled.withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return leveled.select("source", "source_size", "target", F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("share"), "lean")


def length_score() -> Column:
    """From 0 for empty documents to 1 for endless ones."""
    return F.col("size") / (F.col("size") + F.lit(float(MIDDLE_SIZE)))


def inclusion() -> Column:
    """Probability that a document is taken once more.

    It differs from the source's share by a part that, weighted by words,
    cancels out within the source, and that keeps it between 0 and 1.
    """
    return F.col("share") * (1 + (1 - F.col("share")) * (F.col("lean") - length_score()))


def _ranked(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sized`` with the columns of its source, its rank value from 0 to 1 and what it is ranked by."""
    joined = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    drawn = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(DRAWS)) + 0.5) / DRAWS
    mine, other = drawn * (1 - inclusion()), (1 - drawn) * inclusion()
    ranked = joined.withColumn("value", mine / (mine + other))
    return ranked.withColumn("range", F.floor(F.col("value") * RANGES)).withColumn("rank", F.struct("value", F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "size"))


def mixing_plan(sized: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Everything that decides on a document, in a row for each source.

    ``sized`` has doc_id, source and size and is read several times. Each round
    goes down the ranking to the first document that is longer than what its
    source still misses, and the next one goes on behind it with the documents
    that are short enough. The random order leaves few rounds: each passes over
    a random one of the documents left and all that are longer. Words are first
    summed over ranges of the rank value, so only the documents of one range
    have to be put in order. The document that best fills what is missing in
    the end is taken as well.
    """
    sources = source_targets(sized, weights, most_copies)
    sources = sources.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    sources = sources.withColumn("after", F.lit(None).cast(RANK)).withColumn("open", F.lit(True))
    sources = stored(sources.withColumn("spans", F.array().cast(f"array<struct<after: {RANK}, stop: {RANK}, most: double>>")), "mixing_sources")
    while not sources.where("open").isEmpty():
        sources = _next_round(sized, sources)

    gain = F.abs(F.col("missing") - F.col("size"))
    fitting = _ranked(sized, sources).where(~_taken() & (gain < F.col("missing")))
    fitting = fitting.groupBy(F.col("source").alias("of")).agg(F.min_by("rank", F.struct(gain, "rank")).alias("closing"))
    return stored(sources.join(fitting, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mixing_plan")


def _next_round(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with one more span of the ranking in ``spans``; ``open`` where a document was passed over."""
    fitting = F.col("open") & (F.col("size") <= F.col("missing")) & (F.col("after").isNull() | (F.col("rank") > F.col("after")))
    ranges = _ranked(sized, sources).where(fitting).groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    until = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    ranges = ranges.withColumn("until", until).withColumn("over", F.col("until") > F.col("missing"))
    ranges = ranges.groupBy(F.col("source").alias("of")).agg(
        F.min(F.when(F.col("over"), F.col("range"))).alias("last_range"),
        F.coalesce(F.max(F.when(~F.col("over"), F.col("until"))), F.lit(0)).alias("before"),
    )
    sources = stored(sources.join(ranges, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mixing_ranges")

    last = _ranked(sized, sources).where(fitting & (F.col("range") == F.col("last_range")))
    last = last.withColumn("until", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    last = last.withColumn("over", F.col("until") > F.col("missing")).groupBy(F.col("source").alias("of")).agg(
        F.min(F.when(F.col("over"), F.col("rank"))).alias("stop"), F.max(F.when(~F.col("over"), F.col("until"))).alias("until")
    )
    sources = sources.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    span = F.array(F.struct("after", "stop", F.col("missing").alias("most")))
    return stored(
        sources.select(
            *("source", "source_size", "target", "whole", "share", "lean"),
            (F.col("missing") - F.coalesce("until", "before", F.lit(0))).alias("missing"),
            F.col("stop").alias("after"),
            F.col("stop").isNotNull().alias("open"),
            F.when(F.col("open"), F.concat("spans", span)).otherwise(F.col("spans")).alias("spans"),
        ),
        "mixing_round",
    )


def _taken() -> Column:
    rank = F.col("rank")
    return F.exists("spans", lambda s: (s["after"].isNull() | (rank > s["after"])) & (s["stop"].isNull() | (rank < s["stop"])) & (F.col("size") <= s["most"]))


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with ``copies``, how often the mix takes a document, and its source's source_size and target.

    Rows with the same document id and size are decided on together.
    """
    once_more = _taken() | F.coalesce(F.col("rank") == F.col("closing"), F.lit(False))
    return _ranked(sized, plan).select(*sized.columns, "source_size", "target", (F.col("whole") + once_more.cast("long")).alias("copies"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document.

    Rows: doc_id, size, source_size, target (of its source), taken. One row
    per input row; a null or empty text has size 0.
    """
    sized = stored(read_documents(spark, root, "doc_id", "text", "source").select("doc_id", "source", n_words("text").alias("size")), "sizes")
    mixed = with_copies(sized, mixing_plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns as they are."""
    row = docs.select(F.struct("*").alias("row"), "doc_id", "source", n_words("text").alias("size"))
    plan = mixing_plan(stored(row.drop("row"), "sizes"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_copies(row, plan).select("row", copies).select("row.*")
