"""From lines to kept words: the cleaning steps as DataFrame operators.

The steps, in order: optional case folding, skip patterns, digit runs,
splitting into tokens, the length filter (measured before lowercasing),
lowercasing, and the stop list.  Each step is a lazy transformation; the
whole chain runs inside one stage, next to the scan or the shuffle that
removed repeated deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import fold_case, scrub, split_tokens, strip_digits, tokens
from lexicount.operators.joins import small_side


@dataclass(frozen=True)
class Cleaning:
    """How text is cleaned before counting.

    patterns: Java regexes whose matches become a space, applied in order.
    stop_words: one-column DataFrame ``word``; entries are used as written.
    case_sensitive: when False, lines are lowercased before the patterns.
    min_length: shortest kept token, in code points, measured before lowercasing.
    """

    patterns: tuple[str, ...]
    stop_words: DataFrame | None
    case_sensitive: bool = True
    min_length: int = 3


def fold_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    return lines.withColumn(text, fold_case(text))


def scrub_lines(lines: DataFrame, patterns: Iterable[str], text: str = "line") -> DataFrame:
    return lines.withColumn(text, scrub(text, patterns))


def strip_digit_runs(lines: DataFrame, text: str = "line") -> DataFrame:
    return lines.withColumn(text, strip_digits(text))


def tokenize(
    lines: DataFrame, keys: Sequence[str], text: str = "line", with_pos: bool = False
) -> DataFrame:
    """One row per token of already-cleaned text; ``pos`` counts from 1."""
    return _one_row_each(lines, keys, split_tokens(text), with_pos)


def _one_row_each(lines: DataFrame, keys: Sequence[str], found: Column, with_pos: bool) -> DataFrame:
    """One row per token of the array ``found``.

    Null text gives no rows (exploding a null array yields nothing), so no
    filter is needed; one on the cleaned column would be pushed below the
    projection and evaluate every regex twice.
    """
    out = lines.select(*keys, F.posexplode(found) if with_pos else F.explode(found))
    if with_pos:
        return out.select(*keys, (F.col("pos") + 1).alias("pos"), F.col("col").alias("token"))
    return out.withColumnRenamed("col", "token")


def filter_length(tokens: DataFrame, min_length: int = 3) -> DataFrame:
    return tokens.where(F.length("token") >= min_length)


def normalize(tokens: DataFrame) -> DataFrame:
    """Rename ``token`` to ``word``, lowercased."""
    cols = [c for c in tokens.columns if c != "token"]
    return tokens.select(*cols, F.lower("token").alias("word"))


def stop_list(stop_words: DataFrame) -> DataFrame:
    """Distinct stop-list entries, broadcast when the list is small."""
    return small_side(stop_words.select("word").where(F.col("word").isNotNull()).distinct())


def remove_stop_words(words: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drop occurrences whose word equals a stop-list entry exactly."""
    if stop_words is None:
        return words
    return words.join(stop_list(stop_words), "word", "left_anti")


def raw_tokens(
    lines: DataFrame, keys: Sequence[str], cleaning: Cleaning, text: str = "line",
    with_pos: bool = False,
) -> DataFrame:
    """Tokens of cleaned lines, before any filter."""
    return _one_row_each(lines, keys, tokens(text, cleaning.patterns, cleaning.case_sensitive), with_pos)


def kept_words(
    lines: DataFrame, keys: Sequence[str], cleaning: Cleaning, text: str = "line",
    with_pos: bool = False,
) -> DataFrame:
    """One row per kept word occurrence: ``keys`` (and ``pos``), ``word``."""
    toks = raw_tokens(lines, keys, cleaning, text, with_pos)
    return remove_stop_words(normalize(filter_length(toks, cleaning.min_length)), cleaning.stop_words)
