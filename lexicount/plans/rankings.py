"""Frequency tables and rankings over the lines of ``text_lines``.

Each job reads the distinct lines (one row per line_id), cleans them with
the folder's skip patterns and stop list, counts kept words and ranks them
by count descending, then word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import folder_of
from lexicount.functions.time import utc_day
from lexicount.operators.frequency import count_tokens, count_words, sum_counts
from lexicount.operators.ranking import number_rows, top_k
from lexicount.operators.words import kept_words
from lexicount.plans.common import DEFAULT_K, cleaning, counts, stored_counts, words
from lexicount.sinks.tables import store
from lexicount.sources.tables import read_doc_catalog, read_lines


def frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Every kept word per document: (doc, word, cnt), untruncated."""
    return counts(spark, root).select("doc", "word", "cnt")


def top_words_per_document(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Each document's k most frequent kept words: the flagship ranking."""
    return top_k(counts(spark, root), ["doc"], k).select("doc", "rank", "word", "cnt")


def top_words_per_document_folded(
    spark: SparkSession, root: str, k: int = DEFAULT_K
) -> DataFrame:
    """As top_words_per_document, lowercasing lines before the skip patterns."""
    how = cleaning(spark, root, case_sensitive=False)
    return top_k(counts(spark, root, how), ["doc"], k).select("doc", "rank", "word", "cnt")


def top_words_per_document_no_patterns(
    spark: SparkSession, root: str, k: int = DEFAULT_K
) -> DataFrame:
    """As top_words_per_document with pattern skipping off: punctuation stays in words."""
    how = cleaning(spark, root, use_patterns=False)
    return top_k(counts(spark, root, how), ["doc"], k).select("doc", "rank", "word", "cnt")


def count_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every kept word over the whole corpus: (word, cnt)."""
    return count_words(words(spark, root, keys=()))


def top_words_corpus(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """The corpus's k most frequent kept words, counted from all occurrences."""
    return top_k(count_corpus(spark, root), [], k).select("rank", "word", "cnt")


def count_kept_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens that pass the length and stop-word filters."""
    return count_tokens(words(spark, root, keys=()))


def rank_all_words_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Each document's complete frequency table, numbered in ranking order."""
    return number_rows(counts(spark, root), ["doc"]).select("doc", "rank", "word", "cnt")


def order_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The whole frequency table in report order, numbered by ``pos``."""
    ordered = number_rows(
        counts(spark, root), [], [F.asc("doc"), F.desc("cnt"), F.asc("word")], rank="pos"
    )
    return ordered.select("pos", "doc", "word", "cnt")


def catalog_positions(catalog: DataFrame) -> DataFrame:
    """(doc, ordinal): each catalog name's first position."""
    return catalog.groupBy(F.col("doc_name").alias("doc")).agg(F.min("ordinal").alias("ordinal"))


def attach_catalog(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Per-document top k with each document's first catalog position (null if unlisted)."""
    ranked = top_words_per_document(spark, root, k)
    positions = catalog_positions(read_doc_catalog(spark, root))
    return ranked.join(positions, "doc", "left").select("doc", "ordinal", "rank", "word", "cnt")


def top_words_per_folder(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Top k kept words per source folder, the folder being the path before its last '/'."""
    lines = read_lines(spark, root, "line").withColumn("folder", folder_of("file_path"))
    occ = kept_words(lines, ["folder"], cleaning(spark, root))
    return top_k(count_words(occ, ["folder"]), ["folder"], k).select(
        "folder", "rank", "word", "cnt"
    )


def top_words_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent kept words of each UTC day of writing."""
    lines = read_lines(spark, root, "line", "written_at").where(F.col("written_at").isNotNull())
    lines = lines.withColumn("day", utc_day("written_at"))
    occ = kept_words(lines, ["day"], cleaning(spark, root))
    return top_k(count_words(occ, ["day"]), ["day"], k).select("day", "rank", "word", "cnt")


def vocabulary_size_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Distinct kept words per document."""
    return counts(spark, root).groupBy("doc").agg(F.count(F.lit(1)).alias("distinct_words"))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per kept word: documents holding it and its total count."""
    return counts(spark, root).groupBy("word").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("cnt").cast("long").alias("cnt")
    )


def top_word_shares_per_document(
    spark: SparkSession, root: str, k: int = DEFAULT_K
) -> DataFrame:
    """Per-document top k with each word's share of the document's kept tokens."""
    c = stored_counts(spark, root)
    totals = sum_counts(c, ["doc"]).withColumnRenamed("cnt", "_total")
    ranked = top_k(c, ["doc"], k)
    return ranked.join(totals, "doc").select(
        "doc", "rank", "word", "cnt", (F.col("cnt") / F.col("_total")).alias("share")
    )


def with_document_count(df: DataFrame, c: DataFrame) -> DataFrame:
    """Attach D, the number of documents with a kept word, as column ``_d``.

    D is one row, so it is joined by broadcast on a constant key.
    """
    d = c.agg(F.countDistinct("doc").alias("_d")).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(d), "_one").drop("_one")


def candidate_stop_words(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Words in the top k of at least half of all documents, with that share."""
    c = stored_counts(spark, root)
    hits = top_k(c, ["doc"], k).groupBy("word").agg(F.count(F.lit(1)).alias("top_docs"))
    hits = with_document_count(hits, c)
    return hits.where(F.col("top_docs") * 2 >= F.col("_d")).select(
        "word", "top_docs", (F.col("top_docs") / F.col("_d")).alias("share")
    )


def distinctive_words_per_document(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Each document's k most frequent kept words that occur in no other document."""
    c = stored_counts(spark, root)
    single = c.groupBy("word").agg(F.count(F.lit(1)).alias("_docs")).where("_docs = 1")
    own = c.join(single.select("word"), "word", "left_semi")
    return top_k(own, ["doc"], k).select("doc", "rank", "word", "cnt")


def word_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Kept occurrences and distinct words per word length in code points."""
    c = count_corpus(spark, root)
    return c.groupBy(F.length("word").cast("long").alias("length")).agg(
        F.sum("cnt").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def word_first_occurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per document and kept word: first line number, lines holding it, occurrences."""
    occ = words(spark, root, keys=["doc", "line_id", "line_no"], columns=["line_no"])
    per_line = occ.groupBy("doc", "word", "line_id", "line_no").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_line.groupBy("doc", "word").agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_n").cast("long").alias("cnt"),
    )


def build_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Word to documents: postings (doc, cnt) by count descending, then doc."""
    c = stored_counts(spark, root)
    grouped = c.groupBy("word").agg(
        F.collect_list(F.struct(F.negative("cnt").alias("k"), F.col("doc"), F.col("cnt"))).alias(
            "_p"
        ),
        F.count(F.lit(1)).alias("docs"),
        F.sum("cnt").cast("long").alias("total"),
    )
    postings = F.transform(
        F.array_sort("_p"), lambda p: F.struct(p["doc"].alias("doc"), p["cnt"].alias("cnt"))
    )
    return grouped.select("word", "docs", "total", postings.alias("postings"))


def catalog_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Catalog names against documents with lines and kept words."""
    catalog = read_doc_catalog(spark, root).groupBy(F.col("doc_name").alias("doc")).agg(
        F.count(F.lit(1)).alias("catalog_entries"), F.min("ordinal").alias("first_ordinal")
    )
    lines = read_lines(spark, root).groupBy("doc").agg(F.count(F.lit(1)).alias("line_count"))
    kept = count_tokens(words(spark, root), ["doc"])
    out = catalog.join(lines, "doc", "full").join(kept, "doc", "full")
    return out.select(
        "doc",
        F.coalesce("catalog_entries", F.lit(0)).cast("long").alias("catalog_entries"),
        "first_ordinal",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("kept_tokens", F.lit(0)).cast("long").alias("kept_tokens"),
    )


def document_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per document: files, lines, null and blank lines, characters, kept words."""
    lines = store(read_lines(spark, root, "line"), "distinct_lines")
    line_stats = lines.groupBy("doc").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(F.col("line").rlike(r"\A\p{IsWhite_Space}*\z")).alias("blank_lines"),
        F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("long").alias("chars"),
    )
    files = (
        lines.select("doc", "file_path").distinct().groupBy("doc")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    c = count_words(kept_words(lines, ["doc"], cleaning(spark, root)), ["doc"]).groupBy("doc").agg(
        F.sum("cnt").cast("long").alias("kept_tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    out = line_stats.join(files, "doc").join(c, "doc", "left")
    return out.select(
        "doc", "files", "lines", "null_lines", "blank_lines", "chars",
        F.coalesce("kept_tokens", F.lit(0)).cast("long").alias("kept_tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
    )
