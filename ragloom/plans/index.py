"""Index and snapshot jobs over ``chunk_embeddings``: shaping, quantising, validating and loading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.vectors import quantize, sum_squares
from ragloom.functions.vectors import vector_prefix as first_components
from ragloom.operators.answers import latest_versions
from ragloom.operators.index import (
    IDENTITY,
    ParquetIndex,
    action_json,
    index_entries,
    loadable_rows,
    rejection_reason,
    stale_entries,
)
from ragloom.operators.loader import AcceptAllSink, run_bulk_load, writer_summary
from ragloom.sources.snapshots import as_date, latest_date, parquet_sink, read_snapshot_table, write_snapshot_date
from ragloom.sources.tables import checkpointed, read_table, work_dir

log = logging.getLogger(__name__)

# The index the daily job feeds, and the two snapshot dates the load jobs replay.
INDEX_NAME = "answers-em"
INDEX_MODEL = "embed-base-128"
INDEX_DIM = 128
FIRST_LOAD = "2025-05-30"
SECOND_LOAD = "2025-05-31"

_Q = "list_transform(embedding, lambda x: CAST(trunc(x::DOUBLE * 100000 + 0.5) AS BIGINT) / 100000.0)"
_LOADABLE = ("model = 'embed-base-128' AND embedding IS NOT NULL AND len(embedding) = 128 AND "
             "list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))")

QUANTIZED_LATEST_SNAPSHOT_SQL = f"""
SELECT answer_id, chunk_no, chunk,
  CASE WHEN embedding IS NULL THEN NULL
       WHEN list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))) THEN {_Q}
       WHEN len(embedding) = 0 THEN {_Q}
       ELSE NULL END AS em
FROM chunk_embeddings WHERE exec_date = (SELECT max(exec_date) FROM chunk_embeddings)
"""

VECTOR_FIRST_FIVE_SQL = """
SELECT exec_date, answer_id, chunk_no, embedding[1:5] AS em_prefix FROM chunk_embeddings
"""

CONFORMED_LATEST_SNAPSHOT_SQL = """
SELECT answer_id, chunk_no, chunk, embedding FROM chunk_embeddings
WHERE exec_date = (SELECT max(exec_date) FROM chunk_embeddings)
"""

APPENDED_INDEX_SQL = f"""
SELECT answer_id, chunk_no, chunk, {_Q} AS em FROM chunk_embeddings
WHERE exec_date IN (DATE '2025-05-30', DATE '2025-05-31') AND {_LOADABLE}
"""

MERGED_INDEX_SQL = f"""
WITH l AS (SELECT exec_date, answer_id, chunk_no, chunk, {_Q} AS em FROM chunk_embeddings
           WHERE exec_date IN (DATE '2025-05-30', DATE '2025-05-31') AND {_LOADABLE}),
r AS (SELECT *, row_number() OVER (PARTITION BY answer_id, chunk_no, chunk ORDER BY exec_date DESC, em DESC) AS rn FROM l)
SELECT answer_id, chunk_no, chunk, em FROM r WHERE rn = 1
"""

OVERWRITTEN_INDEX_SQL = f"""
WITH l AS (SELECT answer_id, chunk_no, chunk, {_Q} AS em FROM chunk_embeddings
           WHERE exec_date = DATE '2025-05-31' AND {_LOADABLE}),
r AS (SELECT *, row_number() OVER (PARTITION BY answer_id, chunk_no, chunk ORDER BY em DESC) AS rn FROM l)
SELECT answer_id, chunk_no, chunk, em FROM r WHERE rn = 1
"""

STALE_INDEX_ENTRIES_SQL = f"""
WITH l AS (SELECT DISTINCT exec_date, answer_id, chunk_no, chunk FROM chunk_embeddings
           WHERE exec_date IN (DATE '2025-05-30', DATE '2025-05-31') AND {_LOADABLE})
SELECT answer_id, chunk_no, chunk, max(exec_date) AS last_date FROM l
GROUP BY answer_id, chunk_no, chunk
HAVING count(*) FILTER (WHERE exec_date = DATE '2025-05-31') = 0
"""

LOADED_INDEX_SQL = f"""
WITH l AS (SELECT DISTINCT answer_id, chunk_no, chunk, embedding FROM chunk_embeddings
           WHERE exec_date = (SELECT max(exec_date) FROM chunk_embeddings) AND {_LOADABLE}),
r AS (SELECT answer_id, chunk_no, chunk, {_Q} AS em FROM l),
w AS (SELECT *, row_number() OVER (PARTITION BY answer_id, chunk_no, chunk ORDER BY em DESC) AS rn FROM r)
SELECT answer_id, chunk_no, chunk, em FROM w WHERE rn = 1
"""

SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT exec_date FROM chunk_embeddings ORDER BY exec_date DESC LIMIT 2),
o AS (SELECT DISTINCT answer_id, chunk_no, chunk, model, embedding FROM chunk_embeddings WHERE exec_date = (SELECT min(exec_date) FROM d)),
n AS (SELECT DISTINCT answer_id, chunk_no, chunk, model, embedding FROM chunk_embeddings WHERE exec_date = (SELECT max(exec_date) FROM d)),
og AS (SELECT answer_id, chunk_no, chunk, model, min(embedding) AS lo, max(embedding) AS hi FROM o GROUP BY ALL),
ng AS (SELECT answer_id, chunk_no, chunk, model, min(embedding) AS lo, max(embedding) AS hi FROM n GROUP BY ALL)
SELECT coalesce(ng.answer_id, og.answer_id) AS answer_id, coalesce(ng.chunk_no, og.chunk_no) AS chunk_no,
       coalesce(ng.chunk, og.chunk) AS chunk, coalesce(ng.model, og.model) AS model,
       CASE WHEN og.chunk IS NULL THEN 'added' WHEN ng.chunk IS NULL THEN 'removed' ELSE 'changed' END AS status
FROM ng FULL OUTER JOIN og
  ON ng.answer_id IS NOT DISTINCT FROM og.answer_id AND ng.chunk_no IS NOT DISTINCT FROM og.chunk_no
 AND ng.chunk IS NOT DISTINCT FROM og.chunk AND ng.model IS NOT DISTINCT FROM og.model
WHERE og.chunk IS NULL OR ng.chunk IS NULL
   OR NOT (ng.lo IS NOT DISTINCT FROM og.lo AND ng.hi IS NOT DISTINCT FROM og.hi)
"""

VALIDATION_COUNTS_SQL = """
WITH g AS (SELECT exec_date, answer_id, chunk_no, chunk, model, embedding, count(*) AS n FROM chunk_embeddings GROUP BY ALL),
r AS (
  SELECT exec_date, n,
    CASE WHEN embedding IS NULL THEN 'null_vector'
         WHEN len(embedding) = 0 THEN 'empty'
         WHEN model IS NULL OR model <> 'embed-base-128' THEN 'wrong_model'
         WHEN len(embedding) <> 128 THEN 'wrong_dim'
         WHEN NOT list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))) THEN 'non_finite'
         WHEN list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)) = 0 THEN 'zero_norm'
         ELSE 'ok' END AS reason FROM g),
u AS (SELECT exec_date, reason, 1 AS n_rows FROM r UNION ALL SELECT exec_date, 'repeat', n - 1 FROM r WHERE n > 1)
SELECT exec_date, reason, sum(n_rows)::BIGINT AS n_rows FROM u GROUP BY ALL
"""

SNAPSHOTS_WITHOUT_2025_05_30_SQL = """
SELECT exec_date, answer_id, chunk_no, chunk, model, embedding FROM chunk_embeddings WHERE exec_date <> DATE '2025-05-30'
"""


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chunk_embeddings")


def _date_or_latest(df: DataFrame, exec_date):
    return as_date(exec_date) if exec_date else latest_date(df)


def quantize_vectors(spark: SparkSession, root: str, exec_date=None, mode: str = "trunc") -> DataFrame:
    """Every snapshot row of a date with its vector rounded to five decimals as the loader does."""
    snap = snapshot(spark, root)
    day = _date_or_latest(snap, exec_date)
    rows = snap.filter(F.col("exec_date") == F.lit(day))
    return rows.select("answer_id", "chunk_no", "chunk", quantize("embedding", mode).alias("em"))


def vector_prefix(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` components of every stored vector, a compact view for inspection."""
    snap = snapshot(spark, root)
    return snap.select("exec_date", "answer_id", "chunk_no", first_components("embedding", n).alias("em_prefix"))


def conform_embeddings(spark: SparkSession, root: str, exec_date=None) -> DataFrame:
    """A snapshot date shaped to the declared schema; a null chunk fails the job."""
    snap = snapshot(spark, root)
    day = _date_or_latest(snap, exec_date)
    rows = snap.filter(F.col("exec_date") == F.lit(day))
    chunk = F.when(F.col("chunk").isNull(), F.raise_error(F.lit("snapshot row without chunk text"))).otherwise(F.col("chunk"))
    return rows.select(
        "answer_id", "chunk_no", chunk.alias("chunk"), F.col("embedding").cast("array<float>").alias("embedding")
    )


def index_documents_json(spark: SparkSession, root: str, exec_date=None, index_name: str = INDEX_NAME) -> DataFrame:
    """Each loadable row of a date as the bulk action document the index receives."""
    snap = snapshot(spark, root)
    day = _date_or_latest(snap, exec_date)
    return action_json(loadable_rows(snap, INDEX_MODEL, INDEX_DIM, day), index_name)


def _load_dates(spark: SparkSession, root: str, dates, mode: str, job: str) -> DataFrame:
    snap = snapshot(spark, root)
    index = ParquetIndex(spark, f"{work_dir(spark, job)}/index")
    index.create(INDEX_NAME, INDEX_MODEL, INDEX_DIM)
    for i, day in enumerate(dates):
        load_mode = mode if (mode != "overwrite" or i > 0) else "overwrite"
        index.load(index_entries(loadable_rows(snap, INDEX_MODEL, INDEX_DIM, as_date(day))), load_mode)
    return index.entries()


def index_append_load(spark: SparkSession, root: str) -> DataFrame:
    """Two daily snapshots appended, as an index without entry identities grows: every run adds a copy."""
    return _load_dates(spark, root, [FIRST_LOAD, SECOND_LOAD], "append", "index_append_load")


def index_merge_load(spark: SparkSession, root: str) -> DataFrame:
    """Two daily snapshots merged by identity: reloads add nothing, entries keep the newest vector."""
    return _load_dates(spark, root, [FIRST_LOAD, SECOND_LOAD], "merge", "index_merge_load")


def index_overwrite_load(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot replacing the whole index, so dropped chunks leave it."""
    return _load_dates(spark, root, [FIRST_LOAD, SECOND_LOAD], "overwrite", "index_overwrite_load")


def stale_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Merge-loaded entries whose chunk has no loadable row in the latest snapshot."""
    snap = snapshot(spark, root)
    merged = index_merge_load(spark, root)
    latest = loadable_rows(snap, INDEX_MODEL, INDEX_DIM, as_date(SECOND_LOAD))
    stale = stale_entries(merged, latest)
    held = loadable_rows(snap, INDEX_MODEL, INDEX_DIM).filter(
        F.col("exec_date").isin(as_date(FIRST_LOAD), as_date(SECOND_LOAD))
    ).groupBy(*IDENTITY).agg(F.max("exec_date").alias("last_date"))
    cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}")) for c in IDENTITY]
    return stale.alias("s").join(held.alias("h"), cond).select(*[F.col(f"s.{c}") for c in IDENTITY], F.col("h.last_date"))


def repair_index(index: ParquetIndex, snapshots: DataFrame, exec_date) -> DataFrame:
    """Make an index that lost batches, kept dropped chunks or holds copies match one snapshot; returns the writes it took."""
    meta = index.metadata()
    return index.repair(index_entries(loadable_rows(snapshots, meta["model"], meta["dim"], as_date(exec_date))))


def snapshot_delta(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """Chunks added, removed or re-embedded between two snapshot dates (default the two latest).

    Identities are ``(answer_id, chunk_no, chunk, model)`` with nulls equal; vectors
    compare component by component with NaN equal to NaN, as Spark orders arrays.
    """
    snap = snapshot(spark, root)
    if not (old_date and new_date):
        days = [r[0] for r in snap.select("exec_date").distinct().orderBy(F.col("exec_date").desc()).limit(2).collect()]
        new_date, old_date = days[0], days[-1]
    ident = ["answer_id", "chunk_no", "chunk", "model"]

    def side(day, tag):
        rows = snap.filter(F.col("exec_date") == F.lit(as_date(day))).select(*ident, "embedding")
        return rows.groupBy(*ident).agg(F.min("embedding").alias(f"{tag}_lo"), F.max("embedding").alias(f"{tag}_hi"), F.lit(1).alias(f"{tag}_in"))

    o, n = side(old_date, "o").alias("o"), side(new_date, "n").alias("n")
    cond = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ident]
    both = o.join(n, cond, "full_outer")
    status = (
        F.when(F.col("o.o_in").isNull(), F.lit("added"))
        .when(F.col("n.n_in").isNull(), F.lit("removed"))
        .when(~(F.col("o.o_lo").eqNullSafe(F.col("n.n_lo")) & F.col("o.o_hi").eqNullSafe(F.col("n.n_hi"))), F.lit("changed"))
    )
    out = both.select(*[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in ident], status.alias("status"))
    return out.filter(F.col("status").isNotNull())


def snapshot_vector_validation(spark: SparkSession, root: str, index_name: str = INDEX_NAME) -> DataFrame:
    """Every snapshot row checked against the index it feeds, counted per date and reason.

    Exact copies beyond the first are ``repeat``; the first failing check names the
    reason of the others. Rejected rows (not ``ok`` nor ``repeat``) are written to a
    quarantine table with their reason.
    """
    registry = read_table(spark, root, "index_registry").filter(F.col("index_name") == F.lit(index_name)).first()
    model, dim = registry["model"], int(registry["dim"])
    snap = snapshot(spark, root)
    cols = snap.columns
    groups = snap.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    reason = F.coalesce(
        rejection_reason(model, dim),
        F.when(sum_squares("embedding") == 0, F.lit("zero_norm")),
        F.lit("ok"),
    )
    checked = groups.withColumn("reason", reason)
    quarantine = f"{work_dir(spark, 'snapshot_vector_validation')}/quarantine"
    parquet_sink(checked.filter(~F.col("reason").isin("ok", "repeat")).select(*cols, "reason", F.col("_n").alias("copies")), quarantine)
    counts = checked.select("exec_date", "reason", F.lit(1).cast("long").alias("n")).unionByName(
        checked.filter(F.col("_n") > 1).select("exec_date", F.lit("repeat").alias("reason"), (F.col("_n") - 1).cast("long").alias("n"))
    )
    return counts.groupBy("exec_date", "reason").agg(F.sum("n").cast("long").alias("n_rows"))


def snapshot_date_write(spark: SparkSession, root: str, replaced: str = FIRST_LOAD) -> DataFrame:
    """Snapshots written as a date-partitioned zstd table, then one date replaced by an empty result."""
    snap = snapshot(spark, root)
    table = f"{work_dir(spark, 'snapshot_date_write')}/snapshots"
    parquet_sink(snap, table, partition_by=["exec_date"])
    write_snapshot_date(snap.limit(0), table, replaced)
    out = read_snapshot_table(spark, table)
    return out.select("exec_date", "answer_id", "chunk_no", "chunk", "model", "embedding")


def bulk_load_report(spark: SparkSession, root: str, writers: int = 3, batch_size: int = 300, pause_s: float = 1.0) -> DataFrame:
    """The latest date's loadable rows sent through three throttled writers, one report row per batch."""
    docs = index_documents_json(spark, root)
    report = f"{work_dir(spark, 'bulk_load_report')}/report"
    return run_bulk_load(docs, AcceptAllSink(), report, on_error="raise", writers=writers, batch_size=batch_size, pause_s=pause_s)


def index_load_job(spark: SparkSession, root: str, exec_date=None, index_name: str = INDEX_NAME, index_uri: str | None = None) -> DataFrame:
    """Load one snapshot date into a cosine index: create it if absent, check, quantise, send, merge.

    The index's model and dimension come from ``index_registry``. Rows of another
    model or length, or with a non-finite component, are rejected and counted;
    exact repeats load once; entries merge by identity, so reloading changes nothing.
    Rows pass through the retried writers, and the index takes exactly those reported as
    loaded; the reports are written beside the index.
    """
    registry = read_table(spark, root, "index_registry").filter(F.col("index_name") == F.lit(index_name)).first()
    if registry is None:
        raise ValueError(f"index {index_name!r} is not registered")
    model, dim, similarity = registry["model"], int(registry["dim"]), registry["similarity"]
    snap = snapshot(spark, root)
    day = _date_or_latest(snap, exec_date)
    rows = snap.filter(F.col("exec_date") == F.lit(day)).dropDuplicates()
    uri = index_uri or f"{work_dir(spark, 'index_load_job')}/index"
    index = ParquetIndex(spark, uri)
    index.create(index_name, model, dim, similarity)
    rejected = rows.select(rejection_reason(model, dim).alias("reason")).filter(F.col("reason").isNotNull())
    n_rejected = 0
    for r in rejected.groupBy("reason").count().collect():
        n_rejected += r["count"]
        log.info("rejected %s rows of %s: %s", r["count"], day, r["reason"])
    good = loadable_rows(rows, model, dim)
    report = index.send(good, AcceptAllSink(), f"{uri}/_loads/{day}/rows", pause_s=0.0)
    parquet_sink(writer_summary(report, n_rejected), f"{uri}/_loads/{day}/summary")
    return index.entries()


NEWEST_ENTRY_PER_CHUNK_SQL = f"""
WITH l AS (SELECT exec_date, answer_id, chunk_no, chunk, {_Q} AS em FROM chunk_embeddings WHERE {_LOADABLE}),
r AS (SELECT *, row_number() OVER (PARTITION BY answer_id, chunk_no, chunk ORDER BY exec_date DESC, em DESC) AS rn FROM l)
SELECT answer_id, chunk_no, chunk, em FROM r WHERE rn = 1
"""


SNAPSHOTS_WITHOUT_REMOVED_ANSWERS_SQL = """
WITH latest AS (SELECT answer_id, text FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY ingested_at DESC,
                votes DESC NULLS LAST, text DESC NULLS LAST, posted_at DESC, thread_id DESC) = 1)
SELECT exec_date, answer_id, chunk_no, chunk, model, embedding FROM chunk_embeddings c
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.answer_id = c.answer_id AND l.text IN ('[deleted]', '[removed]'))
"""


def removed_answers(answers: DataFrame) -> DataFrame:
    """Ids of answers whose newest version is only the mark of a deletion."""
    return latest_versions(answers).filter(F.col("text").isin("[deleted]", "[removed]")).select("answer_id")


def removed_answers_purge(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of all dates, and the index of the latest, without the answers deleted at their source.

    Both are written as new versions beside the old; dropping the old ones is left to the
    store's retention. Legacy rows without an answer id can't be traced and stay.
    """
    snap, base = snapshot(spark, root), work_dir(spark, "removed_answers_purge")
    removed = checkpointed(removed_answers(read_table(spark, root, "answers")))
    index = ParquetIndex(spark, f"{base}/index")
    index.create(INDEX_NAME, INDEX_MODEL, INDEX_DIM)
    index.load(index_entries(loadable_rows(snap, INDEX_MODEL, INDEX_DIM, latest_date(snap))))
    index.remove_answers(removed)
    kept = snap.join(removed, "answer_id", "left_anti").select(snap.columns)
    parquet_sink(kept.hint("rebalance", "exec_date"), f"{base}/snapshots", partition_by=["exec_date"])
    return spark.read.schema(snap.schema).parquet(f"{base}/snapshots").select("exec_date", "answer_id", "chunk_no", "chunk", "model", "embedding")
