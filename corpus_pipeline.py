"""Preparing a training corpus: five filters and steps, one after another.

``run(spark, root)`` applies them to the ``documents`` table in ``root``. Each
step's result is written to the shared folder and read back as the next one's
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount.llm import languages, mixing, packing, simhash, toxicity
from lexicount.llm.common import read_documents, read_labels, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in none of the languages of the corpus."""
    return languages.keep_known_languages(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic, learned from the ``labels`` table."""
    return toxicity.drop_toxic(docs, read_labels(spark, root))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of token ids with their sequence and place in it, of all documents that the steps keep."""
    docs = read_documents(spark, root)
    for name, step in STAGES:
        docs = stored(step(spark, docs, root), name.replace(" ", "_"))
    return docs
