"""The history of all daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragloom.operators.history import SnapshotHistory
from ragloom.sources.tables import read_table, work_dir

# Dates are numbered without gaps; a version's dates minus their place among its own dates are equal within a run.
VERSIONS_WITH_THEIR_DATES_SQL = """
WITH days AS (SELECT exec_date, row_number() OVER (ORDER BY exec_date) AS place FROM (SELECT DISTINCT exec_date FROM chunk_embeddings)),
v AS (SELECT DISTINCT answer_id, chunk_no, chunk, model, embedding, exec_date FROM chunk_embeddings),
p AS (SELECT v.*, place - row_number() OVER (PARTITION BY answer_id, chunk_no, chunk, model, embedding ORDER BY exec_date) AS run
      FROM v JOIN days USING (exec_date))
SELECT answer_id, chunk_no, chunk, model, embedding, min(exec_date) AS valid_from,
       nullif(max(exec_date), (SELECT max(exec_date) FROM days)) AS valid_to
FROM p GROUP BY answer_id, chunk_no, chunk, model, embedding, run
"""


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """All daily snapshots added to one history, oldest first, so that a chunk kept for months is stored once."""
    snapshots = read_table(spark, root, "chunk_embeddings")
    history = SnapshotHistory(spark, f"{work_dir(spark, 'snapshot_history')}/history")
    for (day,) in snapshots.select("exec_date").distinct().orderBy("exec_date").collect():  # one row a day
        history.add(snapshots.filter(snapshots.exec_date == day), day)
    return history.read()
