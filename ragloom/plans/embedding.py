"""Embedding jobs over ``answers``: the daily snapshot job and its interactive variants."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.text import CHUNK_SIZE, DEFAULT_KEYWORDS, MAX_CHARS
from ragloom.functions.vectors import vector_prefix
from ragloom.operators import corpus as ops
from ragloom.operators.embed import embed_chunks as embed_chunk_rows
from ragloom.operators.embed import embed_column, embed_distinct_texts, spread
from ragloom.operators.embed import embed_questions as embed_question_rows
from ragloom.operators.models import Embedder, HashingEmbedder
from ragloom.plans.hash_sql import hash_embedding_ctes
from ragloom.sources.snapshots import as_date, parquet_sink, read_snapshot_table, write_snapshot_date
from ragloom.sources.snapshots import embedding_checkpoint as write_and_reread
from ragloom.sources.tables import read_table, work_dir

log = logging.getLogger(__name__)

# Run date the registered jobs use when none is given: the last day of the activity span.
DEFAULT_EXEC_DATE = "2025-05-31"

_KW_CHUNKS = """
d AS (SELECT DISTINCT answer_id, text FROM answers
      WHERE text IS NOT NULL AND length(text) > 0 AND contains(text, 'game') AND contains(text, 'hardware')),
kc AS (SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk
       FROM (SELECT answer_id, text, unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d))"""

_ALL_CHUNKS = """
d AS (SELECT DISTINCT answer_id, text FROM answers WHERE text IS NOT NULL AND length(text) > 0),
kc AS (SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk
       FROM (SELECT answer_id, text, unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d))"""

KEYWORD_CHUNK_EMBEDDINGS_SQL = (
    "WITH" + _KW_CHUNKS + "," + hash_embedding_ctes("kc", ["answer_id", "chunk_no", "chunk"], "chunk", "e")
    + "\nSELECT answer_id, chunk_no, chunk, embedding, DATE '2025-05-31' AS exec_date FROM e"
)

ALL_CHUNK_EMBEDDINGS_SQL = (
    "WITH" + _ALL_CHUNKS + "," + hash_embedding_ctes("kc", ["answer_id", "chunk_no", "chunk"], "chunk", "e")
    + "\nSELECT answer_id, chunk_no, chunk, 'hash-128' AS model, embedding FROM e"
)

QUESTION_EMBEDDINGS_SQL = (
    "WITH q AS (SELECT ask_id, question FROM asks WHERE question IS NOT NULL),"
    + hash_embedding_ctes("q", ["ask_id"], "question", "e")
    + "\nSELECT ask_id, 'hash-128' AS model, embedding FROM e"
)

VECTOR_TO_LAST_CHUNK_SQL = (
    """WITH d AS (SELECT DISTINCT answer_id, text FROM answers
      WHERE text IS NOT NULL AND contains(text, 'game') AND contains(text, 'hardware')),
n AS (SELECT answer_id, text, length(text) AS len,
             unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d),
kc AS (SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk,
              row_number() OVER (ORDER BY len DESC, answer_id, text, i) - 1 AS chunk_ord FROM n),"""
    + hash_embedding_ctes("kc", ["chunk_ord"], "chunk", "e")
    + "\nSELECT embedding, max(chunk_ord) AS chunk_ord, count(*) AS n_chunks FROM e GROUP BY embedding"
)

SNAPSHOT_AS_OF_2025_04_15_SQL = (
    """WITH d AS (SELECT DISTINCT answer_id, text FROM answers
      WHERE ingested_at < TIMESTAMPTZ '2025-04-14 21:00:00+00' AND text IS NOT NULL AND length(text) > 0
        AND contains(text, 'game') AND contains(text, 'hardware')),
kc AS (SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk
       FROM (SELECT answer_id, text, unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d)),"""
    + hash_embedding_ctes("kc", ["answer_id", "chunk_no", "chunk"], "chunk", "e")
    + "\nSELECT answer_id, chunk_no, chunk, embedding, DATE '2025-04-15' AS exec_date FROM e"
)


def snapshot_rows(
    corpus: DataFrame,
    exec_date: str | dt.date,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    embedder: Embedder | None = None,
    max_chars: int | None = MAX_CHARS,
    size: int = CHUNK_SIZE,
    observation: Observation | None = None,
) -> DataFrame:
    """The daily job as one lazy plan: distinct answers, keyword filter, cut, chunk, embed.

    Output: ``answer_id, chunk_no, chunk, embedding, exec_date``. With an
    ``observation``, the number of answers kept by the filter is recorded while the
    plan runs, without a separate pass.
    """
    kept = ops.keyword_filter(ops.distinct_answers(corpus), keywords)
    if observation is not None:
        kept = kept.observe(observation, F.count(F.lit(1)).alias("kept"))
    chunks = ops.chunk_text(kept, size, max_chars)
    embedded = embed_chunk_rows(chunks, embedder or HashingEmbedder(128), with_model=False)
    return embedded.select(
        "answer_id", "chunk_no", "chunk", "embedding",
        F.lit(as_date(exec_date)).cast("date").alias("exec_date"),
    )


def run_embedding_job(
    spark: SparkSession,
    input_uri: str,
    output_uri: str,
    exec_date: str | dt.date,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Embed the corpus at ``input_uri`` into a zstd snapshot at ``output_uri``, replacing it.

    All three arguments are required. The corpus is read with its stored schema, the
    filter count is logged from an observation of the single write, and the written
    snapshot is returned as re-read from storage.
    """
    if not exec_date or not input_uri or not output_uri:
        raise ValueError("exec_date, input_uri and output_uri are all required")
    corpus = spark.read.parquet(input_uri)
    seen = Observation("keyword_filter")
    rows = snapshot_rows(corpus, exec_date, keywords, embedder, observation=seen)
    parquet_sink(rows, output_uri)
    log.info("answers kept by the keyword filter: %s", seen.get.get("kept"))
    return spark.read.parquet(output_uri)


def answer_embedding_job(spark: SparkSession, root: str, exec_date: str = DEFAULT_EXEC_DATE, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The daily embedding job over ``answers``, written as the snapshot of ``exec_date``."""
    out = f"{work_dir(spark, 'answer_embedding_job')}/llm/{as_date(exec_date).isoformat()}/llm_em.parquet"
    return run_embedding_job(spark, f"{root.rstrip('/')}/answers.parquet", out, exec_date, keywords)


def corpus_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of every distinct answer's first 5,120 characters, no keyword filter."""
    distinct = ops.distinct_answers(read_table(spark, root, "answers"))
    return ops.chunk_text(distinct, CHUNK_SIZE, MAX_CHARS)


def embed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus chunk embedded with the stand-in model, one vector per chunk."""
    return embed_chunk_rows(corpus_chunks(spark, root), HashingEmbedder(128))


def distinct_text_embedding(spark: SparkSession, root: str) -> DataFrame:
    """As ``embed_chunks``, calling the model once per distinct chunk text."""
    return embed_distinct_texts(corpus_chunks(spark, root), HashingEmbedder(128))


def embed_questions(spark: SparkSession, root: str) -> DataFrame:
    """Each non-null search question embedded whole through the query entry point."""
    return embed_question_rows(read_table(spark, root, "asks"), HashingEmbedder(128))


def embedding_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Embedded chunks written once and re-read, so the model never runs twice for them."""
    out = f"{work_dir(spark, 'embedding_checkpoint')}/chunks.parquet"
    return write_and_reread(embed_chunks(spark, root), out)


def notebook_sample_embedding(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Exploration variant: sample answers, chunk whole texts, keep five vector components.

    Each distinct ``(answer_id, text)`` is kept on a hash of itself and the seed, so the
    sample is Bernoulli and repeatable; a kept answer contributes all of its chunks.
    """
    distinct = ops.distinct_answers(read_table(spark, root, "answers"))
    keyed = distinct.withColumn("_pair", F.xxhash64("answer_id", "text"))
    kept = ops.keyed_sample(keyed, fraction, seed, key="_pair").drop("_pair")
    chunks = ops.chunk_text(kept, CHUNK_SIZE, None)
    embedded = embed_chunk_rows(chunks, HashingEmbedder(128), with_model=False)
    return embedded.select("answer_id", "chunk_no", "chunk", vector_prefix("embedding", 5).alias("em5"))


def vector_to_chunk_map(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct chunk vector with the last chunk position holding it.

    Grouping by the vector aggregates map-side first, so a vector shared by a large
    share of chunks (say, of a canned reply) is combined before the shuffle.
    """
    kept = ops.keyword_filter(ops.distinct_answers(read_table(spark, root, "answers")))
    ordinals = ops.chunk_ordinal(kept)
    embedded = embed_column(spread(ordinals.select("chunk", "chunk_ord")), HashingEmbedder(128), "chunk")
    return embedded.groupBy("embedding").agg(
        F.max("chunk_ord").cast("long").alias("chunk_ord"), F.count(F.lit(1)).cast("long").alias("n_chunks")
    )


def as_of_cutoff(exec_date: str | dt.date, run_hour: int = 5, utc_offset_hours: int = 8) -> dt.datetime:
    """The UTC instant a daily run starts: ``run_hour`` o'clock of ``exec_date`` at UTC+offset."""
    day = as_date(exec_date)
    local = dt.datetime(day.year, day.month, day.day, run_hour)
    return (local - dt.timedelta(hours=utc_offset_hours)).replace(tzinfo=dt.timezone.utc)


def snapshot_as_of_rerun(spark: SparkSession, root: str, exec_date: str = "2025-04-15", keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Rerun a past date over only the answers that had arrived when that day's run began.

    Rows ingested at or after the run's start are left out even if posted earlier,
    so the rerun reproduces that day's snapshot whatever arrived since.
    """
    cutoff = as_of_cutoff(exec_date)
    arrived = read_table(spark, root, "answers").filter(
        F.col("ingested_at") < F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    )
    rows = snapshot_rows(arrived, exec_date, keywords)
    table = f"{work_dir(spark, 'snapshot_as_of_rerun')}/snapshots"
    write_snapshot_date(rows, table, exec_date)
    snap = read_snapshot_table(spark, table).filter(F.col("exec_date") == F.lit(as_date(exec_date)))
    return snap.select("answer_id", "chunk_no", "chunk", "embedding", "exec_date")


def incremental_snapshot(
    corpus: DataFrame,
    previous: DataFrame,
    exec_date: str | dt.date,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    embedder: Embedder | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Embed only the chunks ``previous`` lacks; carry the rest over.

    Returns ``(embedded, snapshot)``: the newly embedded rows, stored so that the model
    runs once for each however often they are read, and the full new
    snapshot, which equals a full recompute because chunks are identified by
    ``(answer_id, chunk_no, chunk)`` (nulls equal) and their vectors depend on the
    text alone. Chunks gone from the corpus are not carried over.
    """
    ident = ["answer_id", "chunk_no", "chunk"]
    kept = ops.keyword_filter(ops.distinct_answers(corpus), keywords)
    chunks = ops.chunk_text(kept, CHUNK_SIZE, MAX_CHARS).alias("n")
    prev = previous.select(*ident, "embedding").alias("p")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ident]
    missing = chunks.join(prev, same, "left_anti")
    embedded = embed_chunk_rows(missing, embedder or HashingEmbedder(128), with_model=False).select(
        *ident, "embedding", F.lit(as_date(exec_date)).cast("date").alias("exec_date")
    )
    embedded = write_and_reread(embedded, f"{work_dir(corpus.sparkSession, 'incremental_snapshot')}/embedded")
    carried = prev.join(chunks, same, "left_semi").select(
        *ident, "embedding", F.lit(as_date(exec_date)).cast("date").alias("exec_date")
    )
    return embedded, carried.unionByName(embedded)
