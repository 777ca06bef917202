"""Operators over an object listing ``(key, size, last_modified)``.

Keys match a prefix byte for byte and case-sensitively. Manifests only plan copies
or deletions; applying a copy plan is a separate, explicit step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.listing import date_in_key, size_label, under_prefix
from ragloom.sources.shipping import ship_package
from ragloom.sources.snapshots import embedding_checkpoint
from ragloom.sources.tables import checkpointed

SNAPSHOT_FOLDER = r"^llm/(\d{4}-\d{2}-\d{2})/llm_em\.parquet/"
DATED_FOLDER = r"^llm/(\d{4}-\d{2}-\d{2})/"


def utc_midnight(day: str | dt.date) -> F.Column:
    """00:00:00 UTC of a date as a TIMESTAMP, whatever the session time zone."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    epoch = int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(epoch))


def inventory(listing: DataFrame, prefix: str) -> DataFrame:
    """Every key under ``prefix`` with its size label in megabytes."""
    return listing.filter(under_prefix("key", prefix)).select(
        "key", "size", "last_modified", size_label("size").alias("size_label")
    )


def prefix_exists(listing: DataFrame, probes: DataFrame, prefix_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: whether any key starts with the probe's prefix.

    Probe prefixes of one length are matched by equality with keys cut to that
    length, an equi-join, so no key is compared with every prefix. The distinct
    prefix lengths are few (bounded by the longest prefix).
    """
    lengths = [r[0] for r in probes.select(F.length(prefix_col)).distinct().collect()]
    heads = None
    for n in lengths:
        part = listing.select(F.substring("key", 1, int(n)).alias("_head")).distinct()
        heads = part if heads is None else heads.unionByName(part)
    if heads is None:
        return probes.withColumn(out_col, F.lit(False))
    found = heads.distinct().withColumn("_hit", F.lit(True))
    joined = probes.join(found, probes[prefix_col] == found["_head"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False))).drop("_head", "_hit")


def key_exists(listing: DataFrame, probes: DataFrame, key_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: whether the probe's exact key is listed."""
    keys = listing.select(F.col("key").alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = probes.join(keys, probes[key_col] == keys["_k"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_hit")


def latest_key(listing: DataFrame, prefix: str, match: str | None = None) -> DataFrame:
    """The most recently modified key under ``prefix`` (containing ``match`` if given).

    Equal times go to the smallest key in byte order. A distributed top-1, so
    nothing is gathered but the winning row; no row when nothing matches.
    """
    df = listing.filter(under_prefix("key", prefix))
    if match is not None:
        df = df.filter(F.col("key").contains(F.lit(match)))
    return df.orderBy(F.col("last_modified").desc(), F.col("key").asc()).limit(1).select("key", "size", "last_modified")


def copy_manifest(listing: DataFrame, src: str, dst: str) -> DataFrame:
    """Plan copying everything under ``src`` to ``dst``, replacing only the leading prefix."""
    rest = F.col("key").substr(F.lit(len(src) + 1), F.length("key"))
    return listing.filter(under_prefix("key", src)).select(
        F.col("key").alias("src_key"), F.concat(F.lit(dst), rest).alias("dst_key"), "size"
    )


def expire_manifest(listing: DataFrame, prefix: str, cutoff: str | dt.date) -> DataFrame:
    """Plan deleting keys under ``prefix`` modified before ``cutoff`` 00:00 UTC, sparing the prefix key."""
    return listing.filter(
        under_prefix("key", prefix) & (F.col("key") != F.lit(prefix)) & (F.col("last_modified") < utc_midnight(cutoff))
    ).select("key", "size", "last_modified")


class ObjectStore:
    """A store that can delete objects. Clients of real stores subclass it; tasks get a pickled copy."""

    def delete(self, keys: list[str]) -> dict[str, str]:
        """Delete objects by their full keys and return the error of each that is still there. An absent key is no error."""
        raise NotImplementedError


def apply_expire_manifest(manifest: DataFrame, store: ObjectStore, report_uri: str, batch: int = 1000) -> DataFrame:
    """Delete the planned objects from ``store`` in parallel and report each: ``key, deleted, error``.

    The plan is fixed before the first deletion, since it may come from a listing that the deletions change. Every object
    goes by its own key, never with a folder. Applying a plan again, as a retried task does, changes nothing more.
    """
    ship_package(manifest.sparkSession)
    plan = checkpointed(manifest.select("key").distinct())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), batch):
                keys = pdf["key"].iloc[at:at + batch].tolist()
                errors = store.delete(keys)
                yield pd.DataFrame({"key": keys, "deleted": [k not in errors for k in keys], "error": [errors.get(k) for k in keys]})

    return embedding_checkpoint(plan.mapInPandas(run, "key STRING, deleted BOOLEAN, error STRING"), report_uri)


def apply_copy_manifest(manifest: DataFrame, src_root: str, dst_root: str) -> DataFrame:
    """Copy each planned object from ``src_root/src_key`` to ``dst_root/dst_key`` in parallel.

    Uses pyarrow's file systems inside the tasks, so any URI they support works.
    Returns one row per object with the bytes copied; run it once per plan.
    """
    ship_package(manifest.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for pdf in batches:
            copied = []
            for s, d in zip(pdf["src_key"], pdf["dst_key"]):
                src_fs, src_path = fs.FileSystem.from_uri(f"{src_root.rstrip('/')}/{s}")
                dst_fs, dst_path = fs.FileSystem.from_uri(f"{dst_root.rstrip('/')}/{d}")
                dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                size = 0
                with src_fs.open_input_stream(src_path) as inp, dst_fs.open_output_stream(dst_path) as out:
                    while True:
                        block = inp.read(8 << 20)
                        if not block:
                            break
                        out.write(block)
                        size += len(block)
                copied.append(size)
            yield pd.DataFrame({"src_key": pdf["src_key"], "dst_key": pdf["dst_key"], "bytes": copied})

    return manifest.select("src_key", "dst_key").mapInPandas(run, "src_key STRING, dst_key STRING, bytes BIGINT")


def snapshot_folders(listing: DataFrame) -> DataFrame:
    """Per dated snapshot folder ``llm/D/llm_em.parquet/``: parts, success marker and leftovers."""
    day = date_in_key("key", SNAPSHOT_FOLDER)
    keyed = listing.withColumn("exec_date", day).filter(F.col("exec_date").isNotNull())
    folder = F.concat(F.lit("llm/"), F.date_format("exec_date", "yyyy-MM-dd"), F.lit("/llm_em.parquet/"))
    rest = F.col("key").substr(F.length(folder) + 1, F.length("key"))
    keyed = keyed.withColumn("_rest", rest)
    is_part = F.col("_rest").startswith("part-") & ~F.col("_rest").contains("/")
    is_success = F.col("_rest") == F.lit("_SUCCESS")
    return keyed.groupBy("exec_date").agg(
        F.sum(F.when(is_part, 1).otherwise(0)).cast("long").alias("n_parts"),
        F.sum(F.when(is_part, F.col("size")).otherwise(0)).cast("long").alias("total_bytes"),
        F.max(is_success).alias("has_success"),
        F.max(F.when(is_success, F.col("last_modified"))).alias("success_at"),
        F.sum(F.when(F.col("_rest").startswith("_temporary/"), 1).otherwise(0)).cast("long").alias("n_temporary"),
    )


def bytes_by_date(listing: DataFrame) -> DataFrame:
    """Objects and bytes under each dated folder ``llm/D/``, with a size label."""
    keyed = listing.withColumn("exec_date", date_in_key("key", DATED_FOLDER)).filter(F.col("exec_date").isNotNull())
    agg = keyed.groupBy("exec_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_objects"), F.sum("size").cast("long").alias("total_bytes")
    )
    return agg.withColumn("size_label", size_label("total_bytes"))
