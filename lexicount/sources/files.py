"""Reading a corpus of plain text files, one document per file name.

Every file under the root is read, in any sub-folder; a line ends at LF, CR
or CRLF, and ``.gz`` files are decompressed.  Spark reports file names in
URI form (a space as ``%20``, a percent sign as ``%25``); the name is
decoded back to the base name exactly as it is on disk.  Files whose names
start with '_' or '.' are treated as hidden by Spark's file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decoded_file_name(uri_name: F.Column) -> F.Column:
    """The on-disk name from Spark's URI-encoded file name ('+' is literal)."""
    return F.url_decode(F.replace(uri_name, F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """(doc, file_path, line): every line of every file under ``root``."""
    df = spark.read.option("recursiveFileLookup", "true").text(root)
    return df.select(
        decoded_file_name(F.col("_metadata.file_name")).alias("doc"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
    )
