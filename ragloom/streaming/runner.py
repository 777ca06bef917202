"""Running streams to completion and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ragloom.sources.storage import is_directory, list_names


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of arriving Parquet files, in arrival order.

    When ``<folder>/<name>.parquet`` is a directory, new files landing in it are
    streamed; otherwise the files of ``folder`` named ``<name>*.parquet`` are.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to ``<sink>/batch=<id>``, replacing it if the batch is replayed.

    A replay after a failure rewrites the same folder, so each batch lands exactly once.
    """
    df.write.option("compression", "zstd").mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={int(batch_id)}")


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` (empty with ``schema`` when there are none)."""
    if not any(n.startswith("batch=") for n in list_names(spark, sink)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink).drop("batch")


# Bytes of rows that a stateful task hands to Python at once: chat turns come with their retrieved text.
STATE_BATCH_BYTES = 2 << 20


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Start streams with the RocksDB state store, which keeps lists and maps per key, and small batches of rows.

    A stream keeps the settings it was started with; the session's own are put back.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(STATE_BATCH_BYTES),
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
