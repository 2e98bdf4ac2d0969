"""Jobs that store counts and rankings as text files in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount.operators.frequency import count_words, observe_kept_tokens
from lexicount.plans.common import words
from lexicount.plans.rankings import build_inverted_index, top_words_corpus, top_words_per_document
from lexicount.session import fresh_folder
from lexicount.sinks import text
from lexicount.sinks.tables import store
from lexicount.sinks.versions import last_version, new_version


def store_frequency_table(spark: SparkSession, root: str, path: str) -> int:
    """Write the per-document frequency table as text; returns the kept-token counter."""
    observed, obs = observe_kept_tokens(words(spark, root))
    text.write_counts(count_words(observed, ["doc"]), path)
    return obs.get["kept_tokens"]


def build_frequency_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the complete per-document frequency table as text and read it back.

    The table is kept at ``path``, by default in a new shared folder; a rerun
    replaces it with a new version.
    """
    path = path or fresh_folder(spark, "frequency_table")
    store_frequency_table(spark, root, new_version(spark, path))
    return text.read_counts(spark, last_version(spark, path))


def stored_top_words_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-document ranked table to the shared folder and read it back."""
    return store(top_words_per_document(spark, root), "top_words_per_document")


def stored_top_words_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus ranked table to the shared folder and read it back."""
    return store(top_words_corpus(spark, root), "top_words_corpus")


def stored_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the word-to-documents index to the shared folder and read it back."""
    return store(build_inverted_index(spark, root), "inverted_index")


def write_document_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write one top-100 report file per document; return the report lines."""
    report = text.document_report(stored_top_words_per_document(spark, root))
    text.write_document_reports(report, fresh_folder(spark, "document_reports"))
    return report


def write_corpus_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus top-100 report as a single file; return its lines."""
    report = text.corpus_report(stored_top_words_corpus(spark, root))
    text.write_corpus_report(report, fresh_folder(spark, "corpus_report"))
    return report
