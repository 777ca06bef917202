"""Listing objects of a store as a DataFrame ``(key, size, last_modified)``.

The prefixes to list are spread over tasks; each task lists its prefixes with
pyarrow's file systems (local, HDFS, S3, GCS, ...), so a bucket with many
prefixes is listed in parallel. Errors surface instead of reading as "missing".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ragloom.sources.shipping import ship_package

LISTING_SCHEMA = "key STRING, size BIGINT, last_modified TIMESTAMP"


def list_objects(spark: SparkSession, root: str, prefixes: Sequence[str]) -> DataFrame:
    """Every object below ``root`` whose key starts with one of ``prefixes``.

    Keys are relative to ``root`` with ``/`` separators; folders are not listed.
    """
    ship_package(spark)
    table = spark.createDataFrame([(p,) for p in prefixes], "prefix STRING")
    base = root.rstrip("/")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base_path = fs.FileSystem.from_uri(base)
        for pdf in batches:
            for prefix in pdf["prefix"]:
                folder = prefix.rsplit("/", 1)[0] if "/" in prefix else ""
                start = f"{base_path}/{folder}".rstrip("/")
                infos = filesystem.get_file_info(fs.FileSelector(start, recursive=True, allow_not_found=True))
                rows = []
                for info in infos:
                    if info.type != fs.FileType.File:
                        continue
                    key = info.path[len(base_path):].lstrip("/")
                    if key.startswith(prefix):
                        rows.append((key, int(info.size), pd.Timestamp(info.mtime).tz_localize(None) if info.mtime else None))
                yield pd.DataFrame(rows, columns=["key", "size", "last_modified"])

    return table.repartition(max(1, min(len(prefixes), spark.sparkContext.defaultParallelism))).mapInPandas(run, LISTING_SCHEMA).dropDuplicates(["key"])
