"""Parsing bulk-loader log lines into counted events.

A line counts only when it matches one of the loader's line forms in full; the
partition comes from the text, since a retried task may log from another executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The loader's line forms: one per sent batch, failed attempts, the final tally, the driver total.
BATCH_LINE = r"^Indexed (\d+) for partition (\d+)\z"
FAILED_LINE = r"^Failed to index (\d+) documents for partition (\d+), retry (\d+)\z"
ERROR_LINE = r"(?s)^Index error: .* for partition (\d+), retry (\d+)\z"
FINAL_LINE = r"^Indexed (\d+) embeddings for partition (\d+)\z"
TOTAL_LINE = r"^Totally (\d+) embeddings to index\z"

LAST_ATTEMPT = 3


def _num(pattern: str, group: int) -> F.Column:
    return F.regexp_extract(F.col("line"), pattern, group).cast("long")


def parse_events(log: DataFrame) -> DataFrame:
    """One row per counted line: ``app_id, logged_at, kind, partition, value, retry``.

    Exact repeated rows count once.
    """
    lines = log.dropDuplicates()
    line = F.col("line")
    kind = (
        F.when(line.rlike(BATCH_LINE), F.lit("batch"))
        .when(line.rlike(FAILED_LINE), F.lit("failed"))
        .when(line.rlike(ERROR_LINE), F.lit("error"))
        .when(line.rlike(FINAL_LINE), F.lit("final"))
        .when(line.rlike(TOTAL_LINE), F.lit("total"))
    )
    partition = (
        F.when(F.col("kind") == "batch", _num(BATCH_LINE, 2))
        .when(F.col("kind") == "failed", _num(FAILED_LINE, 2))
        .when(F.col("kind") == "error", _num(ERROR_LINE, 1))
        .when(F.col("kind") == "final", _num(FINAL_LINE, 2))
    )
    value = (
        F.when(F.col("kind") == "batch", _num(BATCH_LINE, 1))
        .when(F.col("kind") == "failed", _num(FAILED_LINE, 1))
        .when(F.col("kind") == "final", _num(FINAL_LINE, 1))
        .when(F.col("kind") == "total", _num(TOTAL_LINE, 1))
    )
    retry = F.when(F.col("kind") == "failed", _num(FAILED_LINE, 3)).when(F.col("kind") == "error", _num(ERROR_LINE, 2))
    typed = lines.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return typed.select(
        "app_id", "logged_at", "kind", partition.cast("int").alias("partition"), value.alias("value"), retry.alias("retry")
    )


def partition_report(events: DataFrame) -> DataFrame:
    """Per run and partition: batches, rows counted, failed attempts, lost batches, rows seen."""
    per = events.filter(F.col("partition").isNotNull())
    failed = F.col("kind").isin("failed", "error")
    return per.groupBy("app_id", "partition").agg(
        F.sum(F.when(F.col("kind") == "batch", 1).otherwise(0)).cast("long").alias("batches"),
        F.max(F.when(F.col("kind") == "batch", F.col("value"))).cast("long").alias("rows_counted"),
        F.sum(F.when(failed, 1).otherwise(0)).cast("long").alias("failed_attempts"),
        F.sum(F.when(failed & (F.col("retry") == LAST_ATTEMPT), 1).otherwise(0)).cast("long").alias("lost_batches"),
        F.max(F.when(F.col("kind") == "final", F.col("value"))).cast("long").alias("rows_seen"),
    )


def run_summary(log: DataFrame, writers: int = 3) -> DataFrame:
    """Per run: start, rows announced against rows reported, losses and whether it finished."""
    events = parse_events(log)
    parts = partition_report(events)
    started = log.groupBy("app_id").agg(F.min("logged_at").alias("started_at"))
    announced = events.filter(F.col("kind") == "total").groupBy("app_id").agg(F.max("value").alias("announced"))
    per_run = parts.groupBy("app_id").agg(
        F.sum("rows_seen").cast("long").alias("rows_seen"),
        F.sum("lost_batches").cast("long").alias("lost_batches"),
        F.count(F.col("rows_seen")).cast("int").alias("partitions_done"),
    )
    apps = events.select("app_id").distinct()
    out = apps.join(started, "app_id").join(announced, "app_id", "left").join(per_run, "app_id", "left")
    out = out.withColumn("lost_batches", F.coalesce("lost_batches", F.lit(0)).cast("long")).withColumn(
        "partitions_done", F.coalesce("partitions_done", F.lit(0)).cast("int")
    )
    complete = (F.col("partitions_done") == writers) & F.coalesce(F.col("rows_seen") == F.col("announced"), F.lit(False))
    return out.select(
        "app_id", "started_at", F.col("announced").cast("long"), "rows_seen", "lost_batches", "partitions_done",
        complete.alias("complete"),
    )
