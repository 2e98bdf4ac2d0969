"""Storing job outputs as tables in the shared folder.

Each run writes to a new folder, so a rerun never removes or overwrites a
table another run wrote; readers take the folder a run returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexicount.session import fresh_folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
