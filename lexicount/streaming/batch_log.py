"""A table written one micro-batch at a time, safe to replay.

Each micro-batch writes its rows to a new attempt folder under its batch
number.  A batch replayed after a restart writes another attempt with the
same rows; readers take exactly one complete attempt (one holding Spark's
``_SUCCESS`` marker) per batch, so nothing is counted twice and nothing is
ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, part: str | None = None) -> None:
        """Write a batch's rows, with ``part`` in a folder for each value of that column."""
        writer = df.withColumn("part", F.col(part)).write.partitionBy("part") if part else df.write
        writer.parquet(f"{self.path}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")

    def _complete_attempts(self, spark: SparkSession) -> list[str]:
        jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        chosen = []
        for batch in sorted(s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory()):
            attempts = fs.listStatus(jvm.org.apache.hadoop.fs.Path(batch))
            done = sorted(
                a.getPath().toString()
                for a in attempts
                if a.isDirectory()
                and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            if done:
                chosen.append(done[0])
        return chosen

    def snapshot_before(
        self, spark: SparkSession, schema: T.StructType, batch_id: int | None = None
    ) -> DataFrame:
        """The rows of the last complete batch before ``batch_id`` (all batches if None).

        For tables rewritten whole by every batch: a replayed batch reads the
        snapshot its first attempt read, so replays give the same result.
        """
        paths = self._complete_attempts(spark)
        if batch_id is not None:
            paths = [p for p in paths if _batch_of(p) < batch_id]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(paths[-1])

    def parts_before(
        self, spark: SparkSession, schema: T.StructType, batch_id: int | None = None, parts: list[str] | None = None
    ) -> DataFrame:
        """The rows of each part (``parts``, or all) from the last complete batch before ``batch_id`` that wrote it."""
        hadoop = spark._jvm.org.apache.hadoop.fs
        last = {}
        for attempt in self._complete_attempts(spark):
            if batch_id is None or _batch_of(attempt) < batch_id:
                folder = hadoop.Path(attempt)
                for found in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder):
                    name = found.getPath().getName()
                    if name.startswith("part="):
                        last[name.removeprefix("part=")] = found.getPath().toString()
        paths = [path for part, path in last.items() if parts is None or part in parts]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All batches' rows with a ``batch_id`` column."""
        paths = self._complete_attempts(spark)
        if not paths:
            empty = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
            return spark.createDataFrame([], empty)
        df = spark.read.schema(schema).parquet(*paths)
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)", 1).cast("long")
        return df.withColumn("batch_id", batch)

    def latest(self, spark: SparkSession, schema: T.StructType, keys: list[str]) -> DataFrame:
        """Per key, the values of the last batch that wrote it (update-mode upserts)."""
        values = [f.name for f in schema.fields if f.name not in keys]
        df = self.read(spark, schema)
        picked = df.groupBy(*keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_v")
        )
        return picked.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def _batch_of(path: str) -> int:
    return int(path.rsplit("batch=", 1)[1].split("/", 1)[0])
