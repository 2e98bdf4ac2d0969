"""Tables that a rerun replaces.

Each write makes a new version in a folder of its own below the table's path,
and readers take the last one that is complete. Nothing is removed: a job that
still reads the version before is not disturbed, and a write that was cut short
is passed over.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """Number, folder and completeness of each version, in order."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    found = [(f.getName(), f) for f in folders if f.getName().startswith("version-")]
    return sorted((int(n.removeprefix("version-")), f.toString(), fs.exists(hadoop.Path(f, "_SUCCESS"))) for n, f in found)


def new_version(spark: SparkSession, path: str) -> str:
    """The folder to write the next version of the table at ``path`` to."""
    number = max((n for n, *_ in _versions(spark, path)), default=0) + 1
    return f"{path.rstrip('/')}/version-{number:08d}"


def last_version(spark: SparkSession, path: str) -> str:
    """The folder of the last complete version."""
    complete = [folder for _, folder, done in _versions(spark, path) if done]
    if not complete:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return complete[-1]
