"""Session settings and the shared folder jobs write to.

Jobs that store tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors and survives the
loss of any one of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs.  AQE re-plans joins and coalesces small shuffle
# partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster it must be configured.  A local-mode session without one
    (a single machine, as in tests) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexicount-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the configured shared folder the SparkContext checkpoint folder."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/lexicount/{name}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder (never a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
