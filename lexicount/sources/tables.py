"""Readers for the term-frequency tables, each with a declared schema.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a declared schema means a column of the wrong type fails at
the scan instead of deep inside a job, and nothing is inferred per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicount.functions.text import doc_name

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

DOC_CATALOG_SCHEMA = T.StructType(
    [T.StructField("ordinal", T.LongType()), T.StructField("doc_name", T.StringType())]
)

TALLY_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

SKIP_PATTERNS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("pattern", T.StringType())]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

CONVERSATIONS_SCHEMA = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


# A task cleans about this many lines at once. Pairs of their words take some hundred megabytes.
LINES_AT_ONCE = 100_000


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, table))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than cores over all cores.

    Tokenizing is CPU-bound, so a table stored as a few large row groups
    would otherwise be cleaned by a few tasks.  Large inputs already have
    many splits and are left alone, so their raw text is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_text_lines(spark: SparkSession, root: str, table: str = "text_lines") -> DataFrame:
    """The delivered lines of ``text_lines``, or of another table with the same columns, such as ``revised_lines``."""
    return read_table(spark, root, table, TEXT_LINES_SCHEMA)


def in_portions(lines: DataFrame) -> DataFrame:
    """Deal many lines by line_id into portions of about ``LINES_AT_ONCE``.

    A line's words take many times its own room, so the memory of a task that
    sorts or counts them would grow with the table. Fewer lines than that for
    each core are left alone. Parquet files know their number of rows, so
    counting them reads no text.
    """
    portions = lines.count() // LINES_AT_ONCE
    return lines.repartition(portions, "line_id") if portions > lines.sparkSession.sparkContext.defaultParallelism else lines


def distinct_lines(text_lines: DataFrame) -> DataFrame:
    """One row per line_id, with doc derived from the file path.

    Repeated deliveries are exact copies, so any row of a line_id will do.
    This is the one shuffle of raw text in a job; callers select only the
    columns they need first, so the exchange carries nothing else.
    """
    return text_lines.dropDuplicates(["line_id"]).withColumn("doc", doc_name("file_path"))


def read_lines(spark: SparkSession, root: str, *columns: str, table: str = "text_lines") -> DataFrame:
    """Distinct lines of a delivered table with ``doc`` and the requested columns."""
    cols = list(dict.fromkeys(["line_id", "file_path", *columns]))
    return distinct_lines(in_portions(read_text_lines(spark, root, table).select(*cols)))


def read_skip_patterns(spark: SparkSession, root: str) -> list[str]:
    """Skip patterns in ``seq`` order: configuration, written by people."""
    df = read_table(spark, root, "skip_patterns", SKIP_PATTERNS_SCHEMA)
    return [r["pattern"] for r in df.orderBy("seq").collect()]


def read_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words", STOP_WORDS_SCHEMA)


def read_doc_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_catalog", DOC_CATALOG_SCHEMA)


def read_tally_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tally_records", TALLY_RECORDS_SCHEMA)


def read_documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    df = read_table(spark, root, "documents", DOCUMENTS_SCHEMA)
    return spread(df.select(*columns)) if columns else df


def read_conversations(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    df = read_table(spark, root, "conversations", CONVERSATIONS_SCHEMA)
    return spread(df.select(*columns)) if columns else df
