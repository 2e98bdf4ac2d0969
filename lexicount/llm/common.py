"""What several operators of this subpackage share."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicount.session import fresh_folder
from lexicount.sources.tables import read_documents

__all__ = ["bounded_sample", "fold", "read_documents", "read_labels", "stored", "text_function"]

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS_AT_ONCE = 4 << 20
LABELS_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("quality", T.IntegerType()), T.StructField("toxic", T.IntegerType())]
)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{root.rstrip('/')}/labels.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, so that later steps don't repeat its work."""
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python by four megabytes at most, or fewer if the session says so.

    Spark's default takes hundreds of megabytes in every worker and beside the
    executor's heap when the rows are whole documents. Rows without texts are
    small, so their batches stay as they are.
    """
    if int(spark.conf.get(BATCH_BYTES).removesuffix("b")) > TEXTS_AT_ONCE:
        spark.conf.set(BATCH_BYTES, TEXTS_AT_ONCE)


def text_function(function: Callable[[list[bytes | None]], pa.Array], returns: T.DataType | str):
    """A column function over whole texts, handed over as UTF-8 bytes.

    ``bytes.split()`` splits at ASCII white space only and ``bytes.lower()``
    lower-cases A-Z only, which is what most operators here ask for. Marked
    as non-deterministic so that the optimizer never evaluates it twice.
    """

    def over(texts: pa.Array) -> pa.Array:
        return function(texts.cast(pa.large_binary()).to_pylist())

    bound_batches(SparkSession.active())
    return F.arrow_udf(over, returns).asNondeterministic()


def bounded_sample(labelled: DataFrame, label: str, key: str, limit: int, counted: DataFrame | None = None) -> DataFrame:
    """About ``limit`` rows of each label, or all of a label that has fewer.

    A column ``weight`` says how many labelled rows each chosen one stands
    for. Rows are chosen by a hash of ``key``, so reruns choose the same rows.
    The sizes are those in ``counted``, by default ``labelled`` itself, and
    come from its label column alone.
    """
    sizes = {r[label]: r["count"] for r in (labelled if counted is None else counted).groupBy(label).count().collect() if r[label] is not None}
    if not sizes:
        return labelled.limit(0).withColumn("weight", F.lit(1.0))
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, limit / n))).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(drawn < share).withColumn("weight", 1 / share)
