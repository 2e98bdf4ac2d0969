"""Side inputs given as text files instead of tables.

Skip-pattern files hold one Java regex per line, used as written (not
trimmed); several files are read in the order given and merged, a repeated
pattern counting once.  Stop-word files and catalog files hold entries
separated by spaces, one or more per line; a catalog entry's ordinal is its
position in the file, from 0.  A catalog can also give one whole name a line.
An unreadable file raises instead of being
skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import distinct_patterns

LINE_BREAK = r"\r\n|\r|\n"


def _file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of one file, in file order, from 0."""
    whole = spark.read.text(path, wholetext=True)
    pieces = F.split(F.col("value"), LINE_BREAK)
    trimmed = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return whole.select(F.posexplode(trimmed).alias("line_no", "line"))


def read_pattern_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Patterns of all files, in file and line order, repeats and empty lines dropped."""
    patterns: list[str] = []
    for path in paths:
        patterns.extend(r["line"] for r in _file_lines(spark, path).orderBy("line_no").collect())
    return distinct_patterns(patterns)


def _entries(spark: SparkSession, path: str) -> DataFrame:
    lines = _file_lines(spark, path)
    return lines.select("line_no", F.posexplode(F.split("line", " ")).alias("pos", "entry")).where(
        F.col("entry") != ""
    )


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """(word): the entries of a stop-word file, as written."""
    return _entries(spark, path).select(F.col("entry").alias("word")).distinct()


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """(ordinal, doc_name): the lines of a catalog whose names may hold spaces, numbered from 0."""
    return _file_lines(spark, path).select(F.col("line_no").cast("long").alias("ordinal"), F.col("line").alias("doc_name"))


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """(ordinal, doc_name): catalog entries numbered from 0 in file order.

    A catalog file is a small list of names; numbering it is one ordered pass.
    """
    entries = _entries(spark, path)
    order = Window.orderBy("line_no", "pos")
    return entries.select(
        (F.row_number().over(order) - 1).cast("long").alias("ordinal"), F.col("entry").alias("doc_name")
    )
