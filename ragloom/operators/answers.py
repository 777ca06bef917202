"""The current answer table: one row per answer, its most recently ingested version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.sources.versioned import VersionedTable

ANSWER_COLS = ["answer_id", "thread_id", "text", "votes", "posted_at", "ingested_at"]


def version_order() -> F.Column:
    """What ranks the versions of an answer: latest ``ingested_at``, then larger votes, then larger text; nulls lowest."""
    return F.struct(
        F.col("ingested_at"),
        F.col("votes").isNotNull(), F.col("votes"),
        F.col("text").isNotNull(), F.col("text"),
        F.col("posted_at"), F.col("thread_id"),
    )


def latest_versions(rows: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per ``answer_id``, its highest by :func:`version_order`, with the columns ``also`` beside those of an answer.

    The choice depends only on the set of rows, so applying
    arrivals in any order or batching, or twice, gives the same table. ``max_by``
    aggregates map-side, so a much re-crawled answer is reduced before the shuffle.
    """
    cols = [*ANSWER_COLS, *also]
    best = rows.groupBy("answer_id").agg(F.max_by(F.struct(*cols), version_order()).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def upsert_current(table: VersionedTable, arrivals: DataFrame) -> DataFrame:
    """Merge arrivals into the current table keyed by ``answer_id``; returns the new version."""
    current = table.read()
    rows = arrivals.select(*ANSWER_COLS)
    if current is not None:
        rows = current.select(*ANSWER_COLS).unionByName(rows)
    table.write(latest_versions(rows))
    return table.read()
