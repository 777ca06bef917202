"""A table of answers' rows that micro-batches add to, without rewriting what is stored.

``<uri>/load=<n>/`` holds what micro-batch ``n`` brought and, every ``MERGE_EVERY`` batches, ``<uri>/load=<n>-merged/`` what all
batches up to ``n`` come to. Rows are kept in blocks of neighbouring answer ids. Ids rise with time, so a batch of new answers
meets few blocks, and looking up what is stored of its answers reads only those.

Stream, table and checkpoint go together: a replayed batch replaces its own folder, so it counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.sources.snapshots import parquet_sink
from ragloom.sources.storage import exists, list_names

#: Answer ids in one block.
BLOCK = 1_000_000
#: Micro-batches that readers combine before a merged load replaces them.
MERGE_EVERY = 20


def block_of_answer() -> F.Column:
    return F.coalesce(F.floor(F.col("answer_id") / BLOCK), F.lit(-1)).cast("bigint")


class MergedTable:
    """Rows of ``schema`` (with ``answer_id``) below ``uri``; ``merge`` reduces the rows of all batches to those that count.

    ``merge`` must give the same rows whether it is applied to all rows or to rows merged before.
    """

    def __init__(self, spark: SparkSession, uri: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.uri, self.schema, self.merge = spark, uri.rstrip("/"), schema, merge

    def _loads(self, before: int | None) -> list[tuple[int, str]]:
        """Numbers and folders of the last merged load and the batches after it, of those ``before`` a batch."""
        found = []
        for name in list_names(self.spark, self.uri):
            number, _, merged = name.removeprefix("load=").partition("-")
            if name.startswith("load=") and (before is None or int(number) < before) and exists(self.spark, f"{self.uri}/{name}/_SUCCESS"):
                found.append((int(number), merged, name))
        start = max((number for number, merged, _ in found if merged), default=-1)
        return sorted((number, name) for number, merged, name in found if number > start or (merged and number == start))

    def read(self, before: int | None = None, answers: DataFrame | None = None) -> DataFrame:
        """The rows that count, of the batches ``before`` one; with ``answers``, only blocks that hold any of their ids."""
        folders = [f"{self.uri}/{name}" for _, name in self._loads(before)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(f"{self.schema}, load STRING, block BIGINT").option("basePath", self.uri).parquet(*folders)
        if answers is not None:
            blocks = answers.select(block_of_answer().alias("block")).distinct().collect()  # one number for a million ids
            stored = stored.filter(F.col("block").isin([block for (block,) in blocks]))
        return self.merge(stored.drop("load", "block"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store what one micro-batch brings, in place of what an interrupted run of the same batch left."""
        self._write(rows, f"load={int(batch_id)}")
        loads = self._loads(batch_id + 1)
        if len(loads) > MERGE_EVERY:
            self._write(self.read(batch_id + 1), f"load={int(batch_id)}-merged")

    def _write(self, rows: DataFrame, folder: str) -> None:
        placed = rows.withColumn("block", block_of_answer()).hint("rebalance", "block")
        parquet_sink(placed, f"{self.uri}/{folder}", partition_by=["block"])
