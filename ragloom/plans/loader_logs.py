"""Jobs over ``load_log``, the bulk loader's printed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragloom.operators import logs as ops
from ragloom.sources.tables import read_table

_EVENTS = r"""
WITH l AS (SELECT DISTINCT * FROM load_log),
e AS (
  SELECT app_id, logged_at,
    CASE WHEN regexp_full_match(line, 'Indexed (\d+) for partition (\d+)') THEN 'batch'
         WHEN regexp_full_match(line, 'Failed to index (\d+) documents for partition (\d+), retry (\d+)') THEN 'failed'
         WHEN regexp_full_match(line, 'Index error: (?s:.*) for partition (\d+), retry (\d+)') THEN 'error'
         WHEN regexp_full_match(line, 'Indexed (\d+) embeddings for partition (\d+)') THEN 'final'
         WHEN regexp_full_match(line, 'Totally (\d+) embeddings to index') THEN 'total' END AS kind,
    line FROM l),
p AS (
  SELECT app_id, logged_at, kind,
    CASE kind WHEN 'batch' THEN regexp_extract(line, 'Indexed (\d+) for partition (\d+)', 2)
              WHEN 'failed' THEN regexp_extract(line, 'for partition (\d+), retry (\d+)$', 1)
              WHEN 'error' THEN regexp_extract(line, 'for partition (\d+), retry (\d+)$', 1)
              WHEN 'final' THEN regexp_extract(line, 'embeddings for partition (\d+)$', 1) END AS part_txt,
    CASE kind WHEN 'batch' THEN regexp_extract(line, '^Indexed (\d+)', 1)
              WHEN 'failed' THEN regexp_extract(line, '^Failed to index (\d+)', 1)
              WHEN 'final' THEN regexp_extract(line, '^Indexed (\d+)', 1)
              WHEN 'total' THEN regexp_extract(line, '^Totally (\d+)', 1) END AS value_txt,
    CASE WHEN kind IN ('failed', 'error') THEN regexp_extract(line, 'retry (\d+)$', 1) END AS retry_txt
  FROM e WHERE kind IS NOT NULL),
ev AS (SELECT app_id, logged_at, kind, CAST(part_txt AS INT) AS partition, CAST(value_txt AS BIGINT) AS value,
              CAST(retry_txt AS BIGINT) AS retry FROM p),
pr AS (
  SELECT app_id, partition,
    count(*) FILTER (WHERE kind = 'batch') AS batches,
    max(value) FILTER (WHERE kind = 'batch') AS rows_counted,
    count(*) FILTER (WHERE kind IN ('failed', 'error')) AS failed_attempts,
    count(*) FILTER (WHERE kind IN ('failed', 'error') AND retry = 3) AS lost_batches,
    max(value) FILTER (WHERE kind = 'final') AS rows_seen
  FROM ev WHERE partition IS NOT NULL GROUP BY app_id, partition)"""

PARTITION_LOAD_REPORT_SQL = _EVENTS + """
SELECT app_id, partition, batches, rows_counted, failed_attempts, lost_batches, rows_seen FROM pr
"""

LOAD_RUN_SUMMARY_SQL = _EVENTS + """,
runs AS (SELECT DISTINCT app_id FROM ev),
st AS (SELECT app_id, min(logged_at) AS started_at FROM load_log GROUP BY app_id),
an AS (SELECT app_id, max(value) AS announced FROM ev WHERE kind = 'total' GROUP BY app_id),
pp AS (SELECT app_id, sum(rows_seen)::BIGINT AS rows_seen, sum(lost_batches)::BIGINT AS lost_batches,
              count(rows_seen)::INT AS partitions_done FROM pr GROUP BY app_id)
SELECT r.app_id, st.started_at, an.announced, pp.rows_seen, coalesce(pp.lost_batches, 0) AS lost_batches,
       coalesce(pp.partitions_done, 0) AS partitions_done,
       coalesce(coalesce(pp.partitions_done, 0) = 3 AND pp.rows_seen = an.announced, false) AS complete
FROM runs r JOIN st USING (app_id) LEFT JOIN an USING (app_id) LEFT JOIN pp USING (app_id)
"""


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loader run and partition: batches, rows counted, failed attempts, lost batches, rows seen."""
    return ops.partition_report(ops.parse_events(read_table(spark, root, "load_log")))


def load_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per loader run: rows announced against rows reported, and whether every partition finished."""
    return ops.run_summary(read_table(spark, root, "load_log"))
