"""Structured Streaming versions of the counting jobs.

Each job takes a streaming DataFrame of text_lines rows (declared schema),
removes repeated deliveries with streaming deduplication on line_id (kept in
the RocksDB state store, since a copy may come at any later time), cleans
the text exactly as the batch jobs do, and keeps its aggregation in
checkpointed state.  Results go to a ``BatchLog``: update mode writes each
changed key once per micro-batch, and a restart from the checkpoint replays
at most the unfinished batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lexicount.functions.text import doc_name
from lexicount.functions.time import utc_day, utc_hour
from lexicount.operators.frequency import count_words, sum_counts
from lexicount.operators.ranking import top_k
from lexicount.operators.words import Cleaning, kept_words
from lexicount.session import RECOMMENDED_CONF
from lexicount.streaming.batch_log import BatchLog

LATENESS = "2 hours"
LATENESS_SECONDS = 2 * 3600


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job keeps its output table and its checkpoint."""

    output: str
    checkpoint: str


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Each line_id once across all micro-batches, with ``doc``."""
    return lines.dropDuplicates(["line_id"]).withColumn("doc", doc_name("file_path"))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _start(stream: DataFrame, target: StreamTarget, each: Callable[[DataFrame, int], None], mode: str = "append") -> StreamingQuery:
    """Start a job that hands each micro-batch to ``each``.

    A query keeps the settings it starts with. Its state goes to RocksDB, on
    disk: Spark's default holds all keys in the executors' memory. A job that
    has a checkpoint goes on with the store it began with.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return stream.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", target.checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)


def _start_log(agg: DataFrame, target: StreamTarget, mode: str = "update") -> StreamingQuery:
    log = BatchLog(target.output)
    return _start(agg, target, lambda df, batch_id: log.write(df, batch_id), mode)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- per-document and corpus counts ------------------------------------------

DOC_COUNTS_SCHEMA = T.StructType(
    [T.StructField("doc", T.StringType()), T.StructField("word", T.StringType()),
     T.StructField("cnt", T.LongType())]
)
WORD_COUNTS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]
)


def start_document_counts(lines: DataFrame, how: Cleaning, target: StreamTarget) -> StreamingQuery:
    """Keep (doc, word, cnt) current as lines arrive.

    Each micro-batch adds the counts of its new lines to the stored table, so
    the state holds only the ids of lines, not every word of every document.
    """
    log = BatchLog(target.output)
    return _start(distinct_line_stream(lines), target, lambda new, batch_id: log.write(count_words(kept_words(new, ["doc"], how), ["doc"]), batch_id))


def document_counts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The stored counts, summed over the micro-batches."""
    return sum_counts(BatchLog(target.output).read(spark, DOC_COUNTS_SCHEMA), ["doc", "word"])


RANKED_SCHEMA = T.StructType(
    [T.StructField("doc", T.StringType()), T.StructField("rank", T.LongType()),
     T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]
)
CORPUS_RANKED_SCHEMA = T.StructType(
    [T.StructField("rank", T.LongType()), T.StructField("word", T.StringType()),
     T.StructField("cnt", T.LongType())]
)


def refresh_top_k(previous: DataFrame, updates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The new top k per key, from the previous top k and this batch's updated counts.

    Counts in the stream only grow.  A word outside a key's previous top k
    that was not updated still has k words ahead of it, whose counts can only
    have grown, so it cannot enter.  Nor can an updated word with k updated
    words ahead of it, whether its old or its new count is taken.  The new top
    k is therefore the top k of the previous rows and the k first updated
    words, each word with its larger count.  This reads the updates once:
    reading them again would open the state anew.
    """
    cols = [*keys, "word", "cnt"]
    first = top_k(updates.select(*cols), keys, k).select(*cols)
    candidates = previous.select(*cols).unionByName(first).groupBy(*keys, "word").agg(F.max("cnt").alias("cnt"))
    return top_k(candidates, keys, k).select(*keys, "rank", "word", "cnt")


def _start_ranked(
    agg: DataFrame, keys: list[str], k: int, schema: T.StructType, target: StreamTarget
) -> StreamingQuery:
    log = BatchLog(target.output)

    def update(batch: DataFrame, batch_id: int) -> None:
        previous = log.snapshot_before(batch.sparkSession, schema, batch_id)
        log.write(refresh_top_k(previous, batch, keys, k), batch_id)

    return _start(agg, target, update, "update")


def start_top_words_per_document(
    lines: DataFrame, how: Cleaning, target: StreamTarget, k: int = 100
) -> StreamingQuery:
    """Keep the stored per-document ranked table current as lines arrive.

    The state holds every (doc, word) count; each micro-batch rewrites the
    ranked table from the previous one and the batch's updated counts.
    """
    words = kept_words(distinct_line_stream(lines), ["doc"], how)
    agg = words.groupBy("doc", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return _start_ranked(agg, ["doc"], k, RANKED_SCHEMA, target)


def top_words_per_document(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The stored per-document ranked table."""
    return BatchLog(target.output).snapshot_before(spark, RANKED_SCHEMA)


def start_corpus_counts(lines: DataFrame, how: Cleaning, target: StreamTarget) -> StreamingQuery:
    """Keep (word, cnt) over the whole corpus current as lines arrive."""
    words = kept_words(distinct_line_stream(lines), [], how)
    agg = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return _start_log(agg, target)


def start_corpus_top_words(
    lines: DataFrame, how: Cleaning, target: StreamTarget, k: int = 100
) -> StreamingQuery:
    """Keep the stored corpus top k current as lines arrive."""
    words = kept_words(distinct_line_stream(lines), [], how)
    agg = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return _start_ranked(agg, [], k, CORPUS_RANKED_SCHEMA, target)


def corpus_top_words(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The stored corpus ranked table."""
    return BatchLog(target.output).snapshot_before(spark, CORPUS_RANKED_SCHEMA)


# -- kept tokens per hour of arrival -----------------------------------------

HOURLY_TOKENS_SCHEMA = T.StructType(
    [T.StructField("hour_start", T.TimestampType()), T.StructField("kept_tokens", T.LongType())]
)


def start_kept_token_counter(lines: DataFrame, how: Cleaning, target: StreamTarget) -> StreamingQuery:
    """Kept tokens per hour of arrival; hours whose lines keep nothing count 0."""
    once = distinct_line_stream(lines).withColumn("hour_start", utc_hour("arrived_at"))
    every_line = once.select("hour_start", F.lit(0).alias("k"))
    kept = kept_words(once, ["hour_start"], how).select("hour_start", F.lit(1).alias("k"))
    agg = every_line.unionByName(kept).groupBy("hour_start").agg(
        F.sum("k").cast("long").alias("kept_tokens")
    )
    return _start_log(agg, target)


def kept_token_counter(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return BatchLog(target.output).latest(spark, HOURLY_TOKENS_SCHEMA, ["hour_start"])


# -- event-time windows with a lateness bound ----------------------------------

HOURLY_WORDS_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()),
     T.StructField("cnt", T.LongType())]
)


def _delay_micros() -> F.Column:
    return F.unix_micros("arrived_at") - F.unix_micros("written_at")


def is_late(bound_seconds: int = LATENESS_SECONDS) -> F.Column:
    """Written, and arrived more than the bound after it was written."""
    return F.col("written_at").isNotNull() & (_delay_micros() > bound_seconds * 1_000_000)


def late_line_rows(lines: DataFrame) -> DataFrame:
    """(line_id, doc, written_at, arrived_at, delay_seconds) of late lines."""
    return lines.where(is_late()).select(
        "line_id", "doc", "written_at", "arrived_at",
        F.floor(_delay_micros() / 1_000_000).cast("long").alias("delay_seconds"),
    )


def start_hourly_word_counts(
    lines: DataFrame, how: Cleaning, target: StreamTarget, dropped: StreamTarget
) -> list[StreamingQuery]:
    """Word counts per hour of writing; lines more than two hours late go to ``dropped``.

    The watermark on written_at lets Spark drop the state of old windows.
    Lines are dropped by their own delay (arrival minus writing); with
    arrival-ordered input, the watermark never passes a line within the bound.
    """
    once = distinct_line_stream(lines)
    on_time = once.where(F.col("written_at").isNotNull() & ~is_late())
    on_time = on_time.withWatermark("written_at", LATENESS)
    words = kept_words(
        on_time.withColumn("w", F.window("written_at", "1 hour")), ["w"], how
    )
    agg = words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("cnt"))
    agg = agg.select(F.col("w.start").alias("window_start"), "word", "cnt")
    counts_query = _start_log(agg, target)
    late = late_line_rows(once.where(is_late()))
    dropped_query = (
        late.writeStream.format("parquet")
        .option("path", dropped.output)
        .option("checkpointLocation", dropped.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return [counts_query, dropped_query]


def hourly_word_counts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return BatchLog(target.output).latest(spark, HOURLY_WORDS_SCHEMA, ["window_start", "word"])


def start_late_lines(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append each late line once to a Parquet table (exactly-once file sink)."""
    late = late_line_rows(distinct_line_stream(lines))
    return (
        late.writeStream.format("parquet")
        .option("path", target.output)
        .option("checkpointLocation", target.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def late_lines(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return spark.read.parquet(target.output)


# -- first sighting of each word -----------------------------------------------

FIRST_SEEN_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("first_written_at", T.TimestampType()),
     T.StructField("first_doc", T.StringType())]
)


def start_word_first_seen(lines: DataFrame, how: Cleaning, target: StreamTarget) -> StreamingQuery:
    """Per word, the earliest written_at of a line holding it and the smallest such doc.

    The state holds the minimum of (written_at, doc), so a late line with an
    earlier time lowers the stored value in its micro-batch.
    """
    once = distinct_line_stream(lines).where(F.col("written_at").isNotNull())
    words = kept_words(once, ["written_at", "doc"], how)
    agg = words.groupBy("word").agg(F.min(F.struct("written_at", "doc")).alias("_first"))
    agg = agg.select(
        "word", F.col("_first.written_at").alias("first_written_at"),
        F.col("_first.doc").alias("first_doc"),
    )
    return _start_log(agg, target)


def word_first_seen(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return BatchLog(target.output).latest(spark, FIRST_SEEN_SCHEMA, ["word"])


# -- per-day counts with corrections from late lines -----------------------------

DAILY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("word", T.StringType()),
     T.StructField("cnt", T.LongType()), T.StructField("late_cnt", T.LongType())]
)


def start_daily_counts(lines: DataFrame, how: Cleaning, target: StreamTarget) -> StreamingQuery:
    """Each micro-batch merges its counts per writing day into the stored day table; copies of a line count once, whatever batch they come in.

    A batch writes the days it has lines of anew, from their rows before it, so
    a batch that is repeated after a stop gives the same table. Other days stay
    as they are.
    """
    log = BatchLog(target.output)

    def merge(batch: DataFrame, batch_id: int) -> None:
        once = batch.where(F.col("written_at").isNotNull()).withColumn("day", utc_day("written_at"))
        once = once.withColumn("_late", utc_day("arrived_at") > F.col("day"))
        new = kept_words(once, ["day", "_late"], how).groupBy("day", "word").agg(
            F.count(F.lit(1)).alias("cnt"), F.count_if("_late").alias("late_cnt")
        )
        new = new.persist()
        days = [str(r["day"]) for r in new.select("day").distinct().collect()]
        both = log.parts_before(batch.sparkSession, DAILY_SCHEMA, batch_id, days).unionByName(new)
        log.write(both.groupBy("day", "word").agg(*(F.sum(c).alias(c) for c in ("cnt", "late_cnt"))), batch_id, "day")
        new.unpersist()

    return _start(distinct_line_stream(lines), target, merge)


def daily_counts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The stored day table."""
    return BatchLog(target.output).parts_before(spark, DAILY_SCHEMA)
