"""Table access and the shared work folder.

Every job reads its inputs as ``<root>/<name>.parquet`` and writes intermediate or
durable outputs below the folder named by the session's ``spark.checkpoint.dir``,
which on a cluster is a shared file system that survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.split("[")[0] == "local":
        folder = tempfile.mkdtemp(prefix="ragloom-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: jobs write intermediate tables there"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored below :func:`checkpoint_root`, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ragloom/{job}/{uuid.uuid4().hex}"
