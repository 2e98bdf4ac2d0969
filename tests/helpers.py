"""Small builders shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount.operators.frequency import count_words
from lexicount.operators.words import Cleaning, kept_words

# Stop list of the hand-written cases: eight common English words.
EIGHT = ["the", "and", "for", "with", "that", "was", "are", "from"]


def stops(spark: SparkSession, words=EIGHT) -> DataFrame:
    return spark.createDataFrame([(w,) for w in words], "word string")


def lines_df(spark: SparkSession, texts, doc="d") -> DataFrame:
    return spark.createDataFrame([(doc, t) for t in texts], "doc string, line string")


def counts_of(spark, texts, patterns=(r"[\p{Punct}]",), stop_words=EIGHT, case_sensitive=True):
    how = Cleaning(tuple(patterns), stops(spark, stop_words), case_sensitive)
    c = count_words(kept_words(lines_df(spark, texts), ["doc"], how), ["doc"])
    return {r["word"]: r["cnt"] for r in c.collect()}
