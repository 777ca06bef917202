"""A Parquet table replaced version by version.

Each write goes to ``<uri>/v=<n>`` and readers take the highest version whose
write committed (``_SUCCESS`` present). A failed write leaves the previous
version readable, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragloom.sources.storage import exists, list_names


class VersionedTable:
    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_names(self.spark, self.uri):
            if name.startswith("v=") and exists(self.spark, f"{self.uri}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.uri}/v={v[-1]}") if v else None

    def write(self, df: DataFrame) -> int:
        v = self.versions()
        nxt = (v[-1] + 1) if v else 0
        df.write.option("compression", "zstd").parquet(f"{self.uri}/v={nxt}")
        return nxt
