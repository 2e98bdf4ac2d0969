"""From a folder of text files to word counts and finished reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.frequency import count_words, sum_counts
from lexicount.operators.ranking import top_k
from lexicount.operators.words import Cleaning, kept_words
from lexicount.plans.common import DEFAULT_K
from lexicount.plans.rankings import catalog_positions
from lexicount.sinks import text
from lexicount.sources.files import read_text_files
from lexicount.sources.side_inputs import read_catalog_lines, read_pattern_files, read_stop_word_file


def count_text_files(spark: SparkSession, folder: str, how: Cleaning) -> DataFrame:
    """(doc, word, cnt) over every file under ``folder``; files sharing a name form one doc."""
    words = kept_words(read_text_files(spark, folder), ["doc"], how)
    return count_words(words, ["doc"]).select("doc", "word", "cnt")


def report_text_files(
    spark: SparkSession,
    folder: str,
    target: str,
    stop_word_file: str,
    pattern_files: Sequence[str] = (),
    catalog: DataFrame | None = None,
    case_sensitive: bool = True,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Count the words of every file under ``folder`` and write the reports of the k most frequent ones.

    The new folder ``target`` gets ``counts`` (the whole frequency table),
    ``documents`` (a report for each document) and ``corpus`` (one report of
    all). The texts are read once; both rankings come from the stored counts.
    Returns the documents' rankings: doc, ordinal, rank, word, cnt. The ordinal
    is a document's first place in ``catalog`` (ordinal, doc_name; a file's by
    ``read_catalog_file``), null if unlisted or without a catalog.
    """
    how = Cleaning(tuple(read_pattern_files(spark, pattern_files)), read_stop_word_file(spark, stop_word_file), case_sensitive)
    target = target.rstrip("/")
    text.write_counts(count_text_files(spark, folder, how), f"{target}/counts")
    counts = text.read_counts(spark, f"{target}/counts")
    ranked = top_k(counts, ["doc"], k)
    text.write_document_reports(text.document_report(ranked), f"{target}/documents")
    text.write_corpus_report(text.corpus_report(top_k(sum_counts(counts, ["word"]), [], k)), f"{target}/corpus")
    if catalog is None:
        ranked = ranked.withColumn("ordinal", F.lit(None).cast("long"))
    else:
        ranked = ranked.join(catalog_positions(catalog), "doc", "left")
    return ranked.select("doc", "ordinal", "rank", "word", "cnt")


def text_folder_to_reports(
    spark: SparkSession,
    folder: str,
    target: str,
    stop_word_file: str,
    pattern_files: Sequence[str] = (),
    catalog_file: str | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """From paths alone to the written reports of ``report_text_files``; returns the lines of the documents' reports.

    Rows: doc, ordinal (the first line of the catalog that is exactly the
    document's name, from 0; null if none is), line_no, line.
    """
    catalog = read_catalog_lines(spark, catalog_file) if catalog_file else None
    ranked = report_text_files(spark, folder, target, stop_word_file, pattern_files, catalog, k=k)
    return text.document_report(ranked, "ordinal")
