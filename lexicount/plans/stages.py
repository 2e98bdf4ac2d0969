"""Each cleaning step on its own, keyed by line, for inspecting the cleaning.

The steps are the same operators the counting jobs chain together; these
jobs stop after one of them so the intermediate text can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import doc_name, fold_case, scrub, strip_digits
from lexicount.operators.words import (
    Cleaning,
    filter_length,
    normalize,
    raw_tokens,
    remove_stop_words,
    stop_list,
)
from lexicount.plans.common import cleaning
from lexicount.sources.tables import read_lines, read_skip_patterns, read_text_lines


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root, "line")


def fold_case_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct line, lowercased with full Unicode mappings."""
    return _lines(spark, root).select("line_id", fold_case("line").alias("line"))


def scrub_pattern_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct line with every skip-pattern match turned into a space."""
    patterns = read_skip_patterns(spark, root)
    return _lines(spark, root).select("line_id", scrub("line", patterns).alias("line"))


def strip_digit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct line after the skip patterns and then digit runs."""
    patterns = read_skip_patterns(spark, root)
    return _lines(spark, root).select(
        "line_id", strip_digits(scrub("line", patterns)).alias("line")
    )


def _tokens(spark: SparkSession, root: str, keys=("line_id",)) -> DataFrame:
    how = Cleaning(tuple(read_skip_patterns(spark, root)), None)
    return raw_tokens(_lines(spark, root), list(keys), how, with_pos=True)


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw token of every distinct line, numbered from 1 within its line."""
    return _tokens(spark, root).select("line_id", "pos", "token")


def filter_short_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The raw tokens of at least three code points, keeping their positions."""
    return filter_length(_tokens(spark, root)).select("line_id", "pos", "token")


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The long-enough tokens, lowercased into words."""
    return normalize(filter_length(_tokens(spark, root))).select("line_id", "pos", "word")


def remove_stop_word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The word occurrences left after the stop list, with their document."""
    how = cleaning(spark, root)
    words = normalize(filter_length(_tokens(spark, root, ("line_id", "doc"))))
    return remove_stop_words(words, how.stop_words).select("line_id", "pos", "doc", "word")


def stop_word_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many long-enough word occurrences each stop-list entry removed."""
    how = cleaning(spark, root)
    entries = stop_list(how.stop_words)
    words = normalize(filter_length(_tokens(spark, root))).select("word")
    hits = words.join(entries, "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return entries.join(hits, "word", "left").select(
        "word", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )


def token_filter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per document: tokens split out, dropped as short, dropped as stop words, kept."""
    how = cleaning(spark, root)
    toks = _tokens(spark, root, ("doc",))
    entries = stop_list(how.stop_words).withColumn("_stop", F.lit(True))
    flagged = toks.withColumn("_short", F.length("token") < how.min_length).withColumn(
        "word", F.lower("token")
    )
    flagged = flagged.join(entries, "word", "left")
    per_doc = flagged.groupBy("doc").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if("_short").alias("short"),
        F.count_if(~F.col("_short") & F.col("_stop").isNotNull()).alias("stopped"),
    )
    docs = read_text_lines(spark, root).select(doc_name("file_path").alias("doc")).distinct()  # reads no text
    out = docs.join(per_doc, "doc", "left").select(
        "doc",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tokens", "short", "stopped")],
    )
    return out.withColumn("kept", F.col("tokens") - F.col("short") - F.col("stopped"))

