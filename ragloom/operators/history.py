"""One history of the daily snapshots that stores each chunk version once, with the dates that held it.

Layout below the history's folder, to which every added date only appends:

* ``begun/valid_from=<date>/`` versions that the date's snapshot holds and the date before it did not.
* ``ended/by=<date>/`` ids of the versions that were gone on that date, with the last date that held them.

A version is a distinct ``(answer_id, chunk_no, chunk, model, embedding)``; nulls are equal, and so are NaN components. One that
disappears and returns begins again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.sources.snapshots import as_date, parquet_sink
from ragloom.sources.storage import exists, list_names
from ragloom.sources.tables import checkpointed

VERSION = ["answer_id", "chunk_no", "chunk", "model", "embedding"]
VERSION_SCHEMA = "answer_id BIGINT, chunk_no INT, chunk STRING, model STRING, embedding ARRAY<FLOAT>"


class SnapshotHistory:
    """The history kept below ``uri``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def dates(self) -> list[dt.date]:
        """The dates added so far, in order."""
        folders = [name for name in list_names(self.spark, f"{self.uri}/begun") if name.startswith("valid_from=")]
        return sorted(as_date(name.partition("=")[2]) for name in folders if exists(self.spark, f"{self.uri}/begun/{name}/_SUCCESS"))

    def _runs(self) -> DataFrame:
        """Every version and run of dates, with its id; what a date that failed half-way left behind is not read."""
        days = self.dates()
        begun = self.spark.read.schema(f"{VERSION_SCHEMA}, run_id STRING, valid_from DATE").option("basePath", f"{self.uri}/begun")
        ended = self.spark.read.schema("run_id STRING, valid_to DATE, by DATE").option("basePath", f"{self.uri}/ended")
        if not days:
            return self.spark.createDataFrame([], f"{VERSION_SCHEMA}, run_id STRING, valid_from DATE, valid_to DATE")
        ends = ended.parquet(*[f"{self.uri}/ended/by={day}" for day in days]).select("run_id", "valid_to")
        return begun.parquet(*[f"{self.uri}/begun/valid_from={day}" for day in days]).join(ends, "run_id", "left")

    def add(self, snapshot: DataFrame, day: str | dt.date) -> None:
        """Add the snapshot of ``day``, which must be later than all dates added before.

        Only versions that begin and ids of those that end are written. A run that failed can be repeated.
        """
        day, days = as_date(day), self.dates()
        if days and day <= days[-1]:
            raise ValueError(f"{self.uri} already reaches {days[-1]}; {day} can't be added")
        held = self._runs().filter("valid_to IS NULL").select(*VERSION, "run_id", F.lit(False).alias("arrives"))
        arriving = snapshot.select(*VERSION, F.lit(None).cast("string").alias("run_id"), F.lit(True).alias("arrives"))
        versions = held.unionByName(arriving).groupBy(*VERSION).agg(F.max("run_id").alias("run_id"), F.max("arrives").alias("arrives"))
        changes = checkpointed(versions.filter(F.col("run_id").isNull() | ~F.col("arrives")))
        last = F.lit(days[-1] if days else None).cast("date")
        parquet_sink(changes.filter("NOT arrives").select("run_id", last.alias("valid_to")), f"{self.uri}/ended/by={day}")
        begun = changes.filter("arrives").select(*VERSION, F.uuid().alias("run_id"))
        parquet_sink(begun, f"{self.uri}/begun/valid_from={day}")

    def read(self) -> DataFrame:
        """One row per version and unbroken run of dates; ``valid_to`` is null for what the latest date holds."""
        return self._runs().select(*VERSION, "valid_from", "valid_to")

    def snapshot(self, day: str | dt.date) -> DataFrame:
        """The distinct rows of the snapshot of ``day``."""
        day = as_date(day)
        if day not in self.dates():
            raise ValueError(f"{self.uri} has no snapshot of {day}")
        valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
        return self.read().filter(valid).select(F.lit(day).alias("exec_date"), *VERSION)
