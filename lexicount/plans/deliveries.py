"""Hygiene of delivered lines: document names, repeated deliveries, ingest.

Delivery is at least once, so the same line_id can arrive several times.
Ingest keeps one row per line_id, sends rows without text to a quarantine
table, and appends only line_ids the clean table does not hold yet, so a
rerun or a resumed run adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import doc_name
from lexicount.session import fresh_folder
from lexicount.sources.tables import TEXT_LINES_SCHEMA, read_text_lines

CLEAN_COLUMNS = ["line_id", "doc", "file_path", "line_no", "line", "written_at", "arrived_at"]


def derive_document_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct file path with the document name counts are keyed by."""
    paths = read_text_lines(spark, root).select("file_path").distinct()
    return paths.select("file_path", doc_name("file_path").alias("doc"))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """line_ids delivered more than once: copies, whether all agree, first arrival."""
    rows = read_text_lines(spark, root)
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("line_id").agg(
        F.sum("_n").cast("long").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    return per_id.where(F.col("copies") >= 2)


def split_usable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per line_id; quarantine holds rows without text."""
    once = rows.dropDuplicates(["line_id"]).withColumn("doc", doc_name("file_path"))
    clean = once.where(F.col("line").isNotNull()).select(*CLEAN_COLUMNS)
    quarantine = once.where(F.col("line").isNull()).select(*TEXT_LINES_SCHEMA.fieldNames())
    return clean, quarantine


def _existing_ids(spark: SparkSession, path: str) -> DataFrame | None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return spark.read.parquet(path).select("line_id")


def ingest_lines(spark: SparkSession, rows: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Append new usable lines to ``clean_path`` and unusable ones to ``quarantine_path``.

    Only line_ids absent from both tables are appended, so running again over
    the same input, or after an interrupted run, adds no duplicates.
    """
    clean, quarantine = split_usable(rows)
    for path, new in ((clean_path, clean), (quarantine_path, quarantine)):
        seen = _existing_ids(spark, path)
        if seen is not None:
            new = new.join(seen, "line_id", "left_anti")
        new.write.mode("append").parquet(path)


def ingest_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ingest text_lines into a fresh clean table and return it."""
    base = fresh_folder(spark, "ingest_text_lines")
    ingest_lines(spark, read_text_lines(spark, root), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean").select(*CLEAN_COLUMNS)

