"""Text outputs: the tab-separated count table and the ranking reports.

The count table keeps doc, word and cnt as three tab-separated fields, so
hyphens or spaces in either never confuse a reader.  Fields that need it
are quoted with '"' and quotes inside are doubled; leading and trailing
white space is written as is.  The reader declares the schema and fails on
any malformed row instead of skipping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("doc", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)

_TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Header of the corpus report: the two characters for "total", a colon and a space.
CORPUS_REPORT_TITLE = "总计: "


def write_counts(counts: DataFrame, path: str) -> None:
    """Write (doc, word, cnt) as tab-separated text to a new folder."""
    (
        counts.select("doc", "word", "cnt")
        .write.options(**_TSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("header", False)
        .csv(path)
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a count table written by ``write_counts``; a malformed row fails the job."""
    return (
        spark.read.schema(COUNTS_SCHEMA)
        .options(**_TSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .csv(path)
    )


def _ranked_line() -> F.Column:
    return F.format_string("%d %s\t%d", F.col("rank"), F.col("word"), F.col("cnt"))


def document_report(ranked: DataFrame, *columns: str) -> DataFrame:
    """(doc, columns..., line_no, line): a '<doc>:\\t0' header, then '<rank> <word>\\t<cnt>' lines; ``columns`` are a document's own."""
    line = lambda number, text: F.struct(number.cast("long").alias("line_no"), text.alias("line"))
    own = line(F.col("rank"), _ranked_line())
    header = line(F.lit(0), F.concat("doc", F.lit(":\t0")))
    return ranked.select("doc", *columns, F.inline(F.when(F.col("rank") == 1, F.array(header, own)).otherwise(F.array(own))))


def corpus_report(ranked: DataFrame, title: str = CORPUS_REPORT_TITLE) -> DataFrame:
    """(line_no, line): a '<title>\\t0' header, then the ranked lines."""
    spark = ranked.sparkSession
    header = spark.createDataFrame([(0, title + "\t0")], "line_no long, line string")
    body = ranked.select(F.col("rank").cast("long").alias("line_no"), _ranked_line().alias("line"))
    return header.unionByName(body)


def write_document_reports(report: DataFrame, path: str) -> None:
    """One UTF-8 report file per document, lines in line_no order.

    Each document's lines go to one task (a report has at most k + 1 lines),
    sorted there, and the writer starts a file per document folder.
    """
    (
        report.repartition("doc")
        .sortWithinPartitions("doc", "line_no")
        .select("doc", "line")
        .write.partitionBy("doc")
        .option("lineSep", "\n")
        .text(path)
    )


def write_corpus_report(report: DataFrame, path: str) -> None:
    """The corpus report as one UTF-8 file, lines in line_no order."""
    report.coalesce(1).sortWithinPartitions("line_no").select("line").write.option(
        "lineSep", "\n"
    ).text(path)
