"""Session construction and shared work folders.

Jobs that write layers need a place to put them. On a cluster that place must
be shared storage, so every job derives its output folder from the session's
``spark.checkpoint.dir`` setting. Only when that setting is unset (local runs
and tests) is a fresh local folder created and installed as the checkpoint
directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the pipeline is written for: UTC wall clock (event times
# are UTC), adaptive execution for runtime coalescing and skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "wardlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the pipeline's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written layers, checkpoints and stream progress.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    only when neither is set is a local folder created. The context's
    checkpoint directory is installed from the same folder when it is missing,
    so ``checkpoint()`` works in every session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("On a cluster, spark.checkpoint.dir must name a folder that all executors share.")
        root = tempfile.mkdtemp(prefix="wardlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where a result is read several times or its plan has grown large; the
    reliable checkpoint survives the loss of executors.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
