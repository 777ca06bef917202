"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ragloom.sources.tables import work_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The stored rows survive the loss of executors, later steps do not repeat the work
    behind them, and a join on them is planned by their real size: small ones are
    broadcast, and the hot keys of large ones are split by adaptive execution.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
