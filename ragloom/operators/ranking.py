"""Global positions and running totals without a single-partition window.

A window without a partition moves every row into one task. Instead rows are
range-partitioned and sorted on the order keys, summed up inside their partition, and
shifted by the totals of all earlier partitions. That table of totals has one row per
partition, so broadcasting it is bounded by the partition count, not by the data.
Ranges are as many as ``spark.sql.shuffle.partitions`` says.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.sources.tables import checkpointed

# monotonically_increasing_id counts the rows of a partition in its low 33 bits.
_LOW_BITS = (1 << 33) - 1


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    start: int = 0,
    partitions: int | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add ``name``: the 0- or 1-based position of each row in ``order``.

    With ``size``, a column of whole numbers, each row takes up that many positions and
    ``name`` is its first. ``order`` must be a total order over the rows for the result to
    repeat. All columns of ``df`` are stored once on the way, so pass only those needed.
    """
    parts = [partitions] if partitions else []
    ranged = df.repartitionByRange(*parts, *order).sortWithinPartitions(*order).withColumn("_rl_row", F.monotonically_increasing_id())
    ranged = checkpointed(ranged.withColumn("_rl_range", F.shiftright("_rl_row", 33)))
    totals = ranged.groupBy("_rl_range").agg(F.sum(size or F.lit(1)).alias("_rl_total"))
    before = Window.orderBy("_rl_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rl_range", F.coalesce(F.sum("_rl_total").over(before), F.lit(0)).alias("_rl_offset"))
    if size is None:
        local = F.col("_rl_row").bitwiseAND(F.lit(_LOW_BITS))
    else:
        local = F.coalesce(F.sum(size).over(Window.partitionBy("_rl_range").orderBy("_rl_row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = ranged.withColumn("_rl_local", local).join(F.broadcast(offsets), "_rl_range")
    position = (F.col("_rl_offset") + F.col("_rl_local") + F.lit(start)).cast("long")
    return out.withColumn(name, position).drop("_rl_row", "_rl_range", "_rl_local", "_rl_offset")
