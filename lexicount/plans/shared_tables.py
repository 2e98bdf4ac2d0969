"""Term-frequency jobs over the shared ``documents`` and ``conversations`` tables.

These tables hold whole texts rather than lines.  Cleaning is fixed: ASCII
punctuation and digit runs become spaces, and a short English stop list
applies.  Because the punctuation pattern is one character class, it gives
the same tokens on a whole text as on its lines, so texts are not split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import ASCII_PUNCTUATION_CLASS
from lexicount.operators.frequency import count_tokens, count_words
from lexicount.operators.ranking import top_k
from lexicount.operators.words import Cleaning, kept_words
from lexicount.sources.tables import read_conversations, read_documents

# The stop list used for the shared tables: eight common English words.
SHARED_STOP_WORDS = ["the", "and", "for", "with", "that", "was", "are", "from"]

# Line breaks: CRLF counts as one break, then a lone CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def shared_cleaning(spark: SparkSession) -> Cleaning:
    stops = spark.createDataFrame([(w,) for w in SHARED_STOP_WORDS], "word string")
    return Cleaning((ASCII_PUNCTUATION_CLASS,), stops)


def _top_per(df: DataFrame, key: str, spark: SparkSession, k: int) -> DataFrame:
    texts = df.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), "text")
    words = kept_words(texts, ["doc"], shared_cleaning(spark), text="text")
    ranked = top_k(count_words(words, ["doc"]), ["doc"], k)
    return ranked.select(F.col("doc").alias(key), "rank", "word", "cnt")


def top_words_per_source(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top k kept words per source of the documents table (source as the document)."""
    out = _top_per(read_documents(spark, root, "source", "text"), "source", spark, k)
    return out.withColumnRenamed("source", "doc")


def top_words_per_language(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top k kept words per language of the documents table."""
    return _top_per(read_documents(spark, root, "lang", "text"), "lang", spark, k)


def top_words_per_conversation_role(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top k kept words per speaker role of the conversations table."""
    return _top_per(read_conversations(spark, root, "role", "text"), "role", spark, k)


def top_words_corpus_documents(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top k kept words over all texts of the documents table."""
    texts = read_documents(spark, root, "text")
    words = kept_words(texts, [], shared_cleaning(spark), text="text")
    return top_k(count_words(words), [], k).select("rank", "word", "cnt")


def kept_tokens_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source: its number of documents and of kept word occurrences."""
    docs = read_documents(spark, root, "source", "text").where(F.col("source").isNotNull())
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    kept = count_tokens(kept_words(docs, ["source"], shared_cleaning(spark), text="text"), ["source"])
    return sizes.join(kept, "source", "left").select(
        "source", "documents", F.coalesce("kept_tokens", F.lit(0)).cast("long").alias("kept_tokens")
    )


def split_text_lines(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Cut each text at CRLF, CR or LF into numbered lines (key, line_no, line).

    A final empty piece after a trailing break is dropped; null or empty
    text gives no rows.
    """
    pieces = F.split(F.col(text), LINE_BREAK)
    trimmed = F.when(
        F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    usable = texts.where(F.col(text).isNotNull() & (F.col(text) != ""))
    out = usable.select(key, F.posexplode(trimmed).alias("pos", "line"))
    return out.select(key, (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def split_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents table's texts as numbered lines."""
    return split_text_lines(read_documents(spark, root), "doc_id")
