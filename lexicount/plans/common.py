"""Shared inputs of the jobs that read a table folder.

A table folder holds ``text_lines``, ``skip_patterns``, ``stop_words`` and
the other tables as ``<name>.parquet``; every job takes its path as ``root``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexicount.operators.frequency import count_words
from lexicount.operators.words import Cleaning, kept_words
from lexicount.sinks.tables import store
from lexicount.sources.tables import read_lines, read_skip_patterns, read_stop_words

DEFAULT_K = 100


def cleaning(
    spark: SparkSession, root: str, case_sensitive: bool = True, use_patterns: bool = True
) -> Cleaning:
    """The table folder's skip patterns and stop list, with the given options."""
    patterns = tuple(read_skip_patterns(spark, root)) if use_patterns else ()
    return Cleaning(patterns, read_stop_words(spark, root), case_sensitive)


def words(
    spark: SparkSession,
    root: str,
    keys: Sequence[str] = ("doc",),
    columns: Sequence[str] = (),
    how: Cleaning | None = None,
    with_pos: bool = False,
    table: str = "text_lines",
) -> DataFrame:
    """Kept word occurrences of the distinct lines, with ``keys`` kept."""
    lines = read_lines(spark, root, "line", *columns, table=table)
    return kept_words(lines, keys, how or cleaning(spark, root), with_pos=with_pos)


def stored_counts(spark: SparkSession, root: str, table: str = "text_lines") -> DataFrame:
    """The frequency table written to the shared folder, for jobs that use it more than once: the text is cleaned once."""
    return store(counts(spark, root, table=table), "counts")


def counts(spark: SparkSession, root: str, how: Cleaning | None = None, table: str = "text_lines") -> DataFrame:
    """The per-document frequency table (doc, word, cnt)."""
    return count_words(words(spark, root, how=how, table=table), ["doc"])
