"""Jobs over ``store_listing``, the object listing of the snapshot bucket."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators import listing as ops
from ragloom.sources.tables import read_table

_VALID_DAY = "strftime(try_strptime(regexp_extract(key, '{pat}', 1), '%Y-%m-%d'), '%Y-%m-%d') = regexp_extract(key, '{pat}', 1)"
_SNAP_PAT = r"^llm/(\d{4}-\d{2}-\d{2})/llm_em\.parquet/"
_DAY_PAT = r"^llm/(\d{4}-\d{2}-\d{2})/"
_LABEL = "regexp_replace(CAST(round_even(CAST({x} AS DECIMAL(38,0)) / 1000000, 2) AS DECIMAL(38,2))::VARCHAR, '0$', '') || ' M'"

LLM_PREFIX_INVENTORY_SQL = f"""
SELECT key, size, last_modified, {_LABEL.format(x='size')} AS size_label FROM store_listing WHERE starts_with(key, 'llm/')
"""

SNAPSHOT_PATHS_EXIST_SQL = """
WITH d AS (SELECT CAST(unnest(range(DATE '2025-03-01', DATE '2025-06-01', INTERVAL 1 DAY)) AS DATE) AS exec_date),
p AS (SELECT exec_date, 'llm/' || strftime(exec_date, '%Y-%m-%d') || '/llm_em.parquet/' AS folder FROM d)
SELECT exec_date,
       EXISTS (SELECT 1 FROM store_listing s WHERE starts_with(s.key, p.folder)) AS folder_exists,
       EXISTS (SELECT 1 FROM store_listing s WHERE s.key = p.folder || '_SUCCESS') AS success_exists
FROM p
"""

LATEST_LLM_OBJECT_SQL = """
SELECT key, size, last_modified FROM store_listing WHERE starts_with(key, 'llm/')
ORDER BY last_modified DESC, key LIMIT 1
"""

COPY_TO_BACKUP_PLAN_SQL = """
SELECT key AS src_key, 'bak/2025-05-31/' || substr(key, length('llm/2025-05-31/') + 1) AS dst_key, size
FROM store_listing WHERE starts_with(key, 'llm/2025-05-31/')
"""

EXPIRY_PLAN_SQL = """
SELECT key, size, last_modified FROM store_listing
WHERE starts_with(key, 'llm/') AND key <> 'llm/' AND last_modified < TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""

BYTES_PER_DATED_FOLDER_SQL = f"""
WITH k AS (SELECT CAST(regexp_extract(key, '{_DAY_PAT}', 1) AS DATE) AS exec_date, size FROM store_listing
           WHERE regexp_matches(key, '{_DAY_PAT}') AND {_VALID_DAY.format(pat=_DAY_PAT)})
SELECT exec_date, count(*) AS n_objects, sum(size)::BIGINT AS total_bytes, {_LABEL.format(x='sum(size)')} AS size_label
FROM k GROUP BY exec_date
"""

SNAPSHOT_FOLDERS_CTE = f"""
WITH k AS (
  SELECT CAST(regexp_extract(key, '{_SNAP_PAT}', 1) AS DATE) AS exec_date, key, size, last_modified,
         substr(key, length(regexp_extract(key, '{_SNAP_PAT}', 0)) + 1) AS rest
  FROM store_listing WHERE regexp_matches(key, '{_SNAP_PAT}') AND {_VALID_DAY.format(pat=_SNAP_PAT)}),
f AS (
  SELECT exec_date,
    count(*) FILTER (WHERE starts_with(rest, 'part-') AND NOT contains(rest, '/')) AS n_parts,
    coalesce(sum(size) FILTER (WHERE starts_with(rest, 'part-') AND NOT contains(rest, '/')), 0)::BIGINT AS total_bytes,
    bool_or(rest = '_SUCCESS') AS has_success,
    max(last_modified) FILTER (WHERE rest = '_SUCCESS') AS success_at,
    count(*) FILTER (WHERE starts_with(rest, '_temporary/')) AS n_temporary
  FROM k GROUP BY exec_date)"""

INCOMPLETE_SNAPSHOT_FOLDERS_SQL = SNAPSHOT_FOLDERS_CTE + """
SELECT exec_date, n_parts, has_success, n_temporary FROM f WHERE NOT has_success OR n_temporary > 0
"""

LATEST_COMPLETE_SNAPSHOT_SQL = SNAPSHOT_FOLDERS_CTE + """
SELECT exec_date, 'llm/' || strftime(exec_date, '%Y-%m-%d') || '/llm_em.parquet/' AS folder, n_parts, total_bytes, success_at
FROM f WHERE has_success AND n_parts > 0 ORDER BY exec_date DESC LIMIT 1
"""


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_listing")


def file_inventory(spark: SparkSession, root: str, prefix: str = "llm/") -> DataFrame:
    """Every object under a prefix with time, size and a megabyte label."""
    return ops.inventory(listing(spark, root), prefix)


def paths_exist(spark: SparkSession, root: str, start: str = "2025-03-01", end: str = "2025-05-31") -> DataFrame:
    """For every day of the span: does its snapshot folder exist, and its success marker?"""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)), F.expr("INTERVAL 1 DAY"))).alias("exec_date")
    )
    probes = days.withColumn(
        "folder", F.concat(F.lit("llm/"), F.date_format("exec_date", "yyyy-MM-dd"), F.lit("/llm_em.parquet/"))
    ).withColumn("marker", F.concat(F.col("folder"), F.lit("_SUCCESS")))
    lst = listing(spark, root)
    out = ops.key_exists(lst, ops.prefix_exists(lst, probes, "folder", "folder_exists"), "marker", "success_exists")
    return out.select("exec_date", "folder_exists", "success_exists")


def latest_file(spark: SparkSession, root: str, prefix: str = "llm/", match: str | None = None) -> DataFrame:
    """The most recently modified object under a prefix, optionally containing a substring."""
    return ops.latest_key(listing(spark, root), prefix, match)


def copy_prefix_manifest(spark: SparkSession, root: str, src: str = "llm/2025-05-31/", dst: str = "bak/2025-05-31/") -> DataFrame:
    """The plan for copying one prefix to another; applying it is a separate step."""
    return ops.copy_manifest(listing(spark, root), src, dst)


def expire_files_manifest(spark: SparkSession, root: str, prefix: str = "llm/", cutoff: str = "2025-04-01") -> DataFrame:
    """The plan for deleting objects modified before a cutoff date, sparing the prefix key."""
    return ops.expire_manifest(listing(spark, root), prefix, cutoff)


def expire_objects(objects: DataFrame, store: ops.ObjectStore, report_uri: str, prefix: str = "llm/", cutoff: str = "2025-04-01") -> DataFrame:
    """Delete from ``store`` what :func:`expire_files_manifest` plans for its listing ``objects``; one row per deleted key."""
    return ops.apply_expire_manifest(ops.expire_manifest(objects, prefix, cutoff), store, report_uri)


def listing_bytes_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes used by each dated snapshot folder."""
    return ops.bytes_by_date(listing(spark, root))


def incomplete_snapshot_folders(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot folders without a success marker or with temporary leftovers."""
    f = ops.snapshot_folders(listing(spark, root))
    return f.filter(~F.col("has_success") | (F.col("n_temporary") > 0)).select("exec_date", "n_parts", "has_success", "n_temporary")


def latest_complete_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot folder that finished writing, the one a load or restart should read."""
    f = ops.snapshot_folders(listing(spark, root)).filter(F.col("has_success") & (F.col("n_parts") > 0))
    top = f.orderBy(F.col("exec_date").desc()).limit(1)
    folder = F.concat(F.lit("llm/"), F.date_format("exec_date", "yyyy-MM-dd"), F.lit("/llm_em.parquet/"))
    return top.select("exec_date", folder.alias("folder"), "n_parts", "total_bytes", "success_at")


RETENTION_PLAN_SQL = SNAPSHOT_FOLDERS_CTE + f""",
latest AS (SELECT max(exec_date) AS d FROM f WHERE has_success AND n_parts > 0),
dk AS (SELECT CAST(regexp_extract(key, '{_DAY_PAT}', 1) AS DATE) AS exec_date, size FROM store_listing
       WHERE regexp_matches(key, '{_DAY_PAT}') AND {_VALID_DAY.format(pat=_DAY_PAT)})
SELECT exec_date, count(*) AS n_objects, sum(size)::BIGINT AS total_bytes, {_LABEL.format(x='sum(size)')} AS size_label
FROM dk, latest WHERE exec_date < latest.d - INTERVAL 30 DAY GROUP BY exec_date
"""


def snapshot_retention_plan(spark: SparkSession, root: str, keep_days: int = 30) -> DataFrame:
    """Dated folders ``llm/D/`` that may expire: older than ``keep_days`` before the newest
    complete snapshot, which is always kept. One row per date with the objects and bytes freed.

    Only a plan: deleting is left to the store's own tooling.
    """
    lst = listing(spark, root)
    newest = ops.snapshot_folders(lst).filter(F.col("has_success") & (F.col("n_parts") > 0)).agg(F.max("exec_date")).first()[0]
    if newest is None:
        return spark.createDataFrame([], "exec_date DATE, n_objects BIGINT, total_bytes BIGINT, size_label STRING")
    cutoff = newest - dt.timedelta(days=int(keep_days))
    return ops.bytes_by_date(lst).filter(F.col("exec_date") < F.lit(cutoff))
