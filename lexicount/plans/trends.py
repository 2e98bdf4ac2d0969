"""Words whose use rises from one week to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.time import utc_day
from lexicount.operators.frequency import count_words
from lexicount.operators.ranking import top_k, without_noise
from lexicount.operators.words import kept_words
from lexicount.plans.common import cleaning
from lexicount.sinks.tables import store
from lexicount.sources.tables import read_lines

DAYS_BEFORE = 7


def rise(a: Column, n: Column, b: Column, m: Column) -> Column:
    """Log-likelihood ratio of ``a`` in ``n`` occurrences now against ``b`` in ``m`` before, for the same rate in both."""
    rate = (a + b) / (n + m)
    return 2 * (a * F.log(a / (n * rate)) + F.when(b > 0, b * F.log(b / (m * rate))).otherwise(0.0))


def rising_words(counts: DataFrame, k: int = 10, days: int = DAYS_BEFORE) -> DataFrame:
    """(day, rank, word, cnt, cnt_before, score) from (day, word, cnt): the words of each day that rose most against the ``days`` before.

    Days missing from the table count as days without words. A day with no
    words at all in the days before has no ranking. ``counts`` is read twice.
    """
    number = F.unix_date("day")
    before = lambda *keys: Window.partitionBy(*keys).orderBy(number).rangeBetween(-days, -1)
    # A row for each day, so one window over all of them is small.
    totals = counts.groupBy("day").agg(F.sum("cnt").alias("n")).withColumn("m", F.sum("n").over(before())).where("m > 0")
    both = counts.withColumn("cnt_before", F.coalesce(F.sum("cnt").over(before("word")), F.lit(0))).join(F.broadcast(totals), "day")
    risen = both.where(F.col("cnt") / F.col("n") > F.col("cnt_before") / F.col("m"))
    scored = risen.withColumn("score", rise(*map(F.col, ("cnt", "n", "cnt_before", "m")))).withColumn("_key", without_noise("score"))
    ranked = top_k(scored, ["day"], k, [F.desc("_key"), F.desc("cnt"), F.asc("word")])
    return ranked.select("day", "rank", "word", "cnt", "cnt_before", "score")


def trending_words_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten words of each UTC day of writing whose use rose most against the week before."""
    lines = read_lines(spark, root, "line", "written_at").where(F.col("written_at").isNotNull())
    words = kept_words(lines.withColumn("day", utc_day("written_at")), ["day"], cleaning(spark, root))
    return rising_words(store(count_words(words, ["day"]), "day_counts"))
