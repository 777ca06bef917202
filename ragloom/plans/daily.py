"""The daily schedule and the current answer table.

``daily_embedding_run`` chains the embedding job and the index load for one
``exec_date``, as the scheduler runs them each morning: it writes the date's
snapshot, re-reads it from storage and merges it into the index.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.text import DEFAULT_KEYWORDS, MAX_CHARS
from ragloom.operators import corpus
from ragloom.operators.answers import upsert_current
from ragloom.operators.embed import embed_column, spread
from ragloom.operators.index import ParquetIndex, loadable_rows
from ragloom.operators.listing import snapshot_folders
from ragloom.operators.loader import AcceptAllSink
from ragloom.operators.cells import SEARCH_GAIN, train_cells
from ragloom.operators.models import Embedder, HashingEmbedder
from ragloom.operators.search import valid_vectors
from ragloom.plans.embedding import DEFAULT_EXEC_DATE, as_of_cutoff, snapshot_rows
from ragloom.plans.hash_sql import hash_embedding_ctes
from ragloom.plans.storage import SNAPSHOT_FOLDERS_CTE
from ragloom.sources.snapshots import as_date, parquet_sink, write_snapshot_date
from ragloom.sources.storage import list_names, modified_at, read_text, remove_own_file, write_text
from ragloom.sources.tables import checkpointed, read_table, work_dir
from ragloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

LATEST_ANSWER_VERSIONS_SQL = """
SELECT answer_id, thread_id, text, votes, posted_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY answer_id ORDER BY ingested_at DESC, votes DESC NULLS LAST,
         text DESC NULLS LAST, posted_at DESC, thread_id DESC) AS rn FROM answers) WHERE rn = 1
"""

DAILY_RUN_INDEX_SQL = (
    """WITH d AS (SELECT DISTINCT answer_id, text FROM answers
      WHERE text IS NOT NULL AND length(text) > 0 AND contains(text, 'game') AND contains(text, 'hardware')),
kc AS (SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk
       FROM (SELECT answer_id, text, unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d)),"""
    + hash_embedding_ctes("kc", ["answer_id", "chunk_no", "chunk"], "chunk", "e")
    + """
SELECT answer_id, chunk_no, chunk,
       list_transform(embedding, lambda x: CAST(trunc(x::DOUBLE * 100000 + 0.5) AS BIGINT) / 100000.0) AS em FROM e
"""
)


def answers_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Raw answer arrivals upserted into a current table: one row per answer, its newest version."""
    table = VersionedTable(spark, f"{work_dir(spark, 'answers_latest_version')}/current")
    return upsert_current(table, read_table(spark, root, "answers"))


class RunLock:
    """At most one active run per folder: an atomically created lock file, removed on exit.

    The file holds the run's own mark, and the run renews it every ``renewed_every`` for as
    long as it lives. Only a lock that went ``stale_after`` without renewal belongs to a run
    that died, and is taken over: of several runs that find it, the one goes on that first creates the
    claim named for the dead run's mark. A run removes the lock only while it is still its own.
    """

    def __init__(self, spark: SparkSession, uri: str, stale_after: dt.timedelta = dt.timedelta(minutes=15),
                 renewed_every: dt.timedelta = dt.timedelta(minutes=1)):
        self.spark, self.uri, self.stale_after, self.renewed_every = spark, uri, stale_after, renewed_every
        self.mark, self.released = uuid.uuid4().hex, threading.Event()

    def is_own(self) -> bool:
        return read_text(self.spark, self.uri) == self.mark

    def _is_held(self, uri: str) -> bool:
        renewed_at = modified_at(self.spark, uri)
        return renewed_at is not None and dt.datetime.now(dt.timezone.utc) - renewed_at < self.stale_after

    def check(self) -> None:
        """Stop a run that has lost its lock, before it writes anything more."""
        if not self.is_own():
            raise RuntimeError(f"another run took over {self.uri}")

    def _renew(self) -> None:
        while not self.released.wait(self.renewed_every.total_seconds()) and self.is_own():
            write_text(self.spark, self.uri, self.mark, overwrite=True)

    def __enter__(self):
        if not write_text(self.spark, self.uri, self.mark):
            found, claimed = self.uri, False
            while not claimed and not self._is_held(found):
                claim = f"{self.uri}.{read_text(self.spark, found)}"
                claimed = write_text(self.spark, claim, self.mark)
                found = claim  # whoever claimed it before may have died as well
            if not claimed or self._is_held(self.uri):
                raise RuntimeError(f"another run holds {self.uri}")
            write_text(self.spark, self.uri, self.mark, overwrite=True)
        self.renewal = threading.Thread(target=self._renew, daemon=True)
        self.renewal.start()
        return self

    def __exit__(self, *exc):
        self.released.set()
        self.renewal.join()
        if self.is_own():
            remove_own_file(self.spark, self.uri)
        return False


def run_daily(
    spark: SparkSession,
    corpus_uri: str,
    base_uri: str,
    exec_date: str | dt.date,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    embedder: Embedder | None = None,
    index_name: str = "answers-hash",
    cells: int | None = None,
) -> ParquetIndex:
    """Embed ``corpus_uri`` into ``<base>/llm/<date>/llm_em.parquet``, then merge it into ``<base>/index``.

    Rerunning a date rewrites that date's snapshot only (an empty result leaves an
    empty snapshot) and merges the same entries again, so the index is unchanged;
    a run stopped between the two steps is completed by rerunning it. With
    ``cells``, the first run trains that many cells on its snapshot and freezes
    them, so the index is partitioned by cell for probing searches.
    """
    if not exec_date:
        raise ValueError("exec_date is required")
    embedder = embedder or HashingEmbedder(128)
    day = as_date(exec_date).isoformat()
    base = base_uri.rstrip("/")
    with RunLock(spark, f"{base}/_run.lock") as lock:
        snap_uri = f"{base}/llm/{day}/llm_em.parquet"
        rows = snapshot_rows(spark.read.parquet(corpus_uri), day, keywords, embedder)
        parquet_sink(rows, snap_uri)
        lock.check()
        stored = spark.read.parquet(snap_uri).withColumn("model", F.lit(embedder.name))
        index = ParquetIndex(spark, f"{base}/index")
        index.create(index_name, embedder.name, embedder.dim)
        good = loadable_rows(stored, embedder.name, embedder.dim)
        if cells and index.centroids() is None:
            centroids, _ = train_cells(valid_vectors(good, "embedding"), "embedding", int(cells), least_gain=SEARCH_GAIN)
            index.set_cells(centroids)
        lock.check()
        index.send(good, AcceptAllSink(), f"{base}/index/_loads/{day}", pause_s=0.0)
    return index


def daily_embedding_run(spark: SparkSession, root: str, exec_date: str = DEFAULT_EXEC_DATE) -> DataFrame:
    """One scheduled day: the date's snapshot written, re-read and merged into an empty index."""
    base = work_dir(spark, "daily_embedding_run")
    index = run_daily(spark, f"{root.rstrip('/')}/answers.parquet", base, exec_date)
    return index.entries()


SNAPSHOTS_OF_MISSING_DAYS_SQL = (
    SNAPSHOT_FOLDERS_CTE + """,
missing AS (SELECT d::DATE AS exec_date FROM generate_series(DATE '2025-03-01', DATE '2025-05-31', INTERVAL 1 DAY) t(d)
            WHERE d::DATE NOT IN (SELECT exec_date FROM f WHERE has_success AND n_parts > 0)),
d AS (SELECT answer_id, text, min(ingested_at) AS arrived FROM answers
      WHERE text IS NOT NULL AND length(text) > 0 AND contains(text, 'game') AND contains(text, 'hardware') GROUP BY ALL),
p AS (SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk, arrived
      FROM (SELECT *, unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d)),
kc AS (SELECT answer_id, chunk_no, chunk, min(arrived) AS arrived FROM p GROUP BY ALL),"""
    + hash_embedding_ctes("kc", ["answer_id", "chunk_no", "chunk"], "chunk", "e")
    + """
SELECT exec_date, answer_id, chunk_no, chunk, embedding FROM e JOIN missing
  ON epoch(arrived) < epoch(exec_date::TIMESTAMP) - 3 * 3600
"""
)


def snapshot_backfill(spark: SparkSession, root: str, first: str = "2025-03-01", last: str = "2025-05-31",
                      keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Write the snapshots of all days from ``first`` to ``last`` that lack a complete one, each as its own run would have.

    A day's run sees the answers that had arrived when it began, so a chunk belongs to all
    missing days after its first arrival. Every chunk is embedded once, however many days
    take it. A day without chunks gets an empty snapshot; complete days aren't touched.
    """
    start, end = as_date(first), as_date(last)
    folders = snapshot_folders(read_table(spark, root, "store_listing")).filter("has_success AND n_parts > 0")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("exec_date"))
    missing = checkpointed(days.join(folders.select("exec_date"), "exec_date", "left_anti"))

    answers = corpus.keyword_filter(read_table(spark, root, "answers"), keywords)
    arrived = answers.groupBy("answer_id", "text").agg(F.min("ingested_at").alias("arrived"))
    chunks = corpus.chunk_text(arrived, max_chars=MAX_CHARS, keep=["arrived"])
    chunks = chunks.groupBy("answer_id", "chunk_no", "chunk").agg(F.min("arrived").alias("arrived"))
    # A run begins this long before midnight (UTC) of its date.
    lead = int(dt.datetime.combine(start, dt.time(), dt.timezone.utc).timestamp() - as_of_cutoff(start).timestamp())
    first_run = F.date_add(F.lit("1970-01-01").cast("date"), (F.floor((F.unix_micros("arrived") / 1_000_000 + lead) / 86400) + 1).cast("int"))
    chunks = chunks.withColumn("first_run", F.greatest(first_run, F.lit(start))).filter(F.col("first_run") <= F.lit(end))
    embedded = embed_column(spread(chunks.drop("arrived")), HashingEmbedder(128), "chunk")
    rows = embedded.withColumn("exec_date", F.explode(F.sequence("first_run", F.lit(end)))).drop("first_run").join(missing, "exec_date", "left_semi")

    table = f"{work_dir(spark, 'snapshot_backfill')}/snapshots"
    parquet_sink(rows.hint("rebalance", "exec_date"), table, partition_by=["exec_date"])
    filled = set(list_names(spark, table))
    for (day,) in missing.collect():  # one row for each day of the calendar at most
        if f"exec_date={day}" not in filled:
            write_snapshot_date(spark.createDataFrame([], rows.schema), table, day)
    schema = "exec_date DATE, answer_id BIGINT, chunk_no INT, chunk STRING, embedding ARRAY<FLOAT>"
    return spark.read.schema(schema).parquet(table).select("exec_date", "answer_id", "chunk_no", "chunk", "embedding")
