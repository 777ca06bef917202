"""Writing snapshots and checkpoints of embedded chunks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_sink(df: DataFrame, uri: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write zstd Parquet; ``overwrite`` replaces the target folder."""
    writer = df.write.option("compression", "zstd").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)


def embedding_checkpoint(df: DataFrame, uri: str) -> DataFrame:
    """Write embedded rows once and return the re-read table.

    Later actions read the files instead of re-running the model, and the rows keep
    their ids and chunk text beside the vectors.
    """
    parquet_sink(df, uri)
    return df.sparkSession.read.parquet(uri)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def write_snapshot_date(df: DataFrame, table_uri: str, exec_date: str | dt.date) -> str:
    """Replace the ``exec_date`` partition of a date-partitioned snapshot table.

    The date's folder is overwritten directly, so an empty result leaves an empty
    partition rather than the old rows (dynamic partition overwrite would keep them),
    and no other date is touched. Returns the partition folder.
    """
    day = as_date(exec_date).isoformat()
    folder = f"{table_uri.rstrip('/')}/exec_date={day}"
    parquet_sink(df.drop("exec_date"), folder)
    return folder


def read_snapshot_table(spark: SparkSession, table_uri: str) -> DataFrame:
    """Read a date-partitioned snapshot table with ``exec_date`` as a DATE column."""
    df = spark.read.option("basePath", table_uri).parquet(table_uri)
    return df.withColumn("exec_date", F.col("exec_date").cast("date"))


def latest_date(df: DataFrame, col: str = "exec_date"):
    """The largest value of a date column, as a Python date (one scalar to the driver)."""
    return df.agg(F.max(col)).first()[0]
