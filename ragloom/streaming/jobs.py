"""Streaming jobs. Each takes ``(spark, root)``, streams one table of ``root`` as it
arrives, checkpoints below the session's checkpoint folder and returns the sink's
content once everything available has been processed.

Restarting any of them with the same checkpoint and sink resumes where it
stopped: offsets and state come from the checkpoint, and each micro-batch is
written to its own folder (or merged idempotently), so a replayed batch lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.prompts import render_prompt
from ragloom.functions.text import DEFAULT_KEYWORDS, chunk_pieces, contains_all, truncate
from ragloom.operators.answers import ANSWER_COLS, latest_versions, version_order
from ragloom.operators.embed import embed_column, embed_lists, spread
from ragloom.operators.generate import generate
from ragloom.functions.vectors import quantize
from ragloom.operators.index import ENTRY_COLS, IDENTITY, loadable_rows, stale_entries
from ragloom.operators.models import DigestGenerator, HashingEmbedder
from ragloom.operators.search import assemble_context, knn_join, topn_k, valid_vectors
from ragloom.plans.chat import chat_corpus
from ragloom.operators import corpus as ops_corpus
from ragloom.plans.daily import LATEST_ANSWER_VERSIONS_SQL
from ragloom.plans.embedding import DEFAULT_EXEC_DATE
from ragloom.plans.hash_sql import hash_embedding_ctes
from ragloom.sources.snapshots import as_date
from ragloom.plans.index import INDEX_DIM, INDEX_MODEL
from ragloom.plans.search import HIT_COLS, question_vectors, snapshot_candidates
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import checkpointed, read_table, work_dir
from ragloom.streaming.chat_state import SessionAnswers, output_schema
from ragloom.streaming.merged import MergedTable
from ragloom.streaming.runner import keyed_state_store, read_batches, run_available, table_stream, write_batch

SNAPSHOT_SCHEMA = "answer_id BIGINT, chunk_no INT, chunk STRING, embedding ARRAY<FLOAT>, exec_date DATE"
SYNCED_SCHEMA = ("answer_id BIGINT, thread_id BIGINT, text STRING, votes BIGINT, posted_at TIMESTAMP, ingested_at TIMESTAMP, "
                 "vectors ARRAY<ARRAY<FLOAT>>")

CHUNKS_OF_CURRENT_ANSWERS_SQL = (
    f"WITH latest AS ({LATEST_ANSWER_VERSIONS_SQL})," + """
kc AS (SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk
       FROM (SELECT answer_id, text, unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM latest
             WHERE contains(text, 'game') AND contains(text, 'hardware'))),"""
    + hash_embedding_ctes("kc", ["answer_id", "chunk_no", "chunk"], "chunk", "e")
    + "\nSELECT answer_id, chunk_no, chunk, embedding FROM e"
)


def embedded_chunks(spark: SparkSession, uri: str) -> MergedTable:
    """What :func:`start_embed_stream` keeps below ``uri``: every chunk once."""
    return MergedTable(spark, uri, SNAPSHOT_SCHEMA, lambda rows: rows)


def start_embed_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, exec_date=DEFAULT_EXEC_DATE, trigger=None):
    """Chunk and embed answers as their files arrive into the snapshot at ``sink``.

    Only chunks that the snapshot lacks reach the embedder, so repeats and re-crawls
    arriving later, however late, add nothing. What is stored is looked up in the snapshot
    itself, in the blocks of the arriving answers; the stream keeps no state but its offsets.
    """
    snapshot = embedded_chunks(spark, sink)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kept = ops_corpus.keyword_filter(ops_corpus.distinct_answers(batch))
        chunks = ops_corpus.chunk_text(kept, 512, 5120).dropDuplicates(IDENTITY)
        fresh = stale_entries(chunks, snapshot.read(batch_id, kept))
        embedded = embed_column(fresh, HashingEmbedder(128), "chunk").withColumn("exec_date", F.lit(as_date(exec_date)))
        snapshot.write(embedded, batch_id)

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_embed(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings kept fresh from the answer files as they arrive."""
    base = work_dir(spark, "stream_embed")
    q = start_embed_stream(spark, table_stream(spark, root, "answers"), f"{base}/sink", f"{base}/checkpoint")
    run_available(q)
    return embedded_chunks(spark, f"{base}/sink").read()


def synced_answers(spark: SparkSession, uri: str) -> MergedTable:
    """What :func:`start_answer_sync_stream` keeps below ``uri``: each answer's current version with its chunks' vectors."""
    return MergedTable(spark, uri, SYNCED_SCHEMA, lambda rows: latest_versions(rows, also=["vectors"]))


def current_pieces() -> F.Column:
    """The chunks of an answer's text, or null where the text lacks a keyword."""
    return F.when(contains_all("text", DEFAULT_KEYWORDS), chunk_pieces(truncate("text")))


def start_answer_sync_stream(spark: SparkSession, source: DataFrame, uri: str, checkpoint: str, trigger=None):
    """Keep each answer's chunks those of its current version as answers arrive.

    An answer's text and vectors are one row, so a newer version takes the place of all older chunks,
    and a deletion is a version without chunks. It stays known as such, so that an older version arriving late
    doesn't bring the answer back. A re-crawl with the same text keeps its vectors; only changed texts are embedded.
    """
    answers = synced_answers(spark, uri)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        known = answers.read(batch_id, batch).select(
            "answer_id", version_order().alias("known_order"), F.col("text").alias("known_text"), F.col("vectors").alias("known_vectors"))
        arrived = latest_versions(batch).withColumn("order", version_order()).join(known, "answer_id", "left")
        newer = arrived.filter(F.col("known_order").isNull() | (F.col("order") > F.col("known_order")))
        same = F.col("known_order").isNotNull() & F.col("text").eqNullSafe(F.col("known_text"))
        texts = newer.select(*ANSWER_COLS, F.when(same, F.col("known_vectors")).alias("kept"), F.when(~same, current_pieces()).alias("pieces"))
        embedded = embed_lists(texts, HashingEmbedder(128), "pieces", "made")
        answers.write(embedded.select(*ANSWER_COLS, F.coalesce("made", "kept").alias("vectors")), batch_id)

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def synced_chunks(spark: SparkSession, uri: str) -> DataFrame:
    """The chunks of all current answers with their vectors."""
    current = synced_answers(spark, uri).read().filter("vectors IS NOT NULL")
    pairs = current.select("answer_id", F.posexplode(F.arrays_zip(current_pieces().alias("chunk"), F.col("vectors").alias("embedding"))))
    return pairs.select("answer_id", F.col("pos").alias("chunk_no"), "col.chunk", "col.embedding")


def stream_answer_sync(spark: SparkSession, root: str) -> DataFrame:
    """The chunks to search, kept true to the forum as answers are posted, edited and deleted."""
    base = work_dir(spark, "stream_answer_sync")
    run_available(start_answer_sync_stream(spark, table_stream(spark, root, "answers"), f"{base}/answers", f"{base}/checkpoint"))
    return synced_chunks(spark, f"{base}/answers")


def upserted_entries(spark: SparkSession, uri: str) -> MergedTable:
    """What :func:`start_index_upsert_stream` keeps below ``uri``: per identity the newest date's entry, then the largest vector."""

    def newest(rows: DataFrame) -> DataFrame:
        value = F.struct("exec_date", "em")
        return rows.groupBy(*IDENTITY).agg(F.max(value).alias("newest")).select(*IDENTITY, "newest.*")

    return MergedTable(spark, uri, "answer_id BIGINT, chunk_no INT, chunk STRING, exec_date DATE, em ARRAY<DOUBLE>", newest)


def start_index_upsert_stream(spark: SparkSession, source: DataFrame, table_uri: str, checkpoint: str, trigger=None):
    """Merge loadable snapshot rows into the index as they arrive, keeping each entry's newest date.

    A micro-batch writes only what it brings. Which entry is newest depends on the set of rows alone, so replaying a batch,
    or batches arriving out of date order, leaves the same index.
    """
    entries = upserted_entries(spark, table_uri)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = loadable_rows(batch, INDEX_MODEL, INDEX_DIM)
        entries.write(entries.merge(rows.select(*IDENTITY, "exec_date", quantize("embedding").alias("em"))), batch_id)

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_index_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The index kept current from snapshot files as they arrive."""
    base = work_dir(spark, "stream_index_upsert")
    q = start_index_upsert_stream(spark, table_stream(spark, root, "chunk_embeddings"), f"{base}/index", f"{base}/checkpoint")
    run_available(q)
    return upserted_entries(spark, f"{base}/index").read().select(*ENTRY_COLS)


def start_question_stream(spark: SparkSession, source: DataFrame, root: str, sink: str, checkpoint: str, trigger=None):
    """Answer questions as they arrive against a static snapshot: retrieve, build context, prompt, generate.

    The snapshot's searchable rows and the question vectors are checkpointed once
    when the stream starts, so a micro-batch reads them instead of recomputing them.
    """
    cands = checkpointed(snapshot_candidates(spark, root).select(*HIT_COLS, F.col("embedding").alias("cvec")))
    vectors = checkpointed(question_vectors(spark, root).drop("k"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        asked = batch.filter(F.col("question").isNotNull())
        qs = asked.select("ask_id", topn_k().alias("k")).join(vectors, "ask_id")
        hits = knn_join(qs, cands, ["ask_id"], HIT_COLS, "qvec", "cvec", "k")
        ctx = assemble_context(asked.select("ask_id", "question"), hits)
        prompts = ctx.select("ask_id", "question", "n_hits", render_prompt("context", "question").alias("prompt"))
        write_batch(generate(prompts, DigestGenerator()).select("ask_id", "question", "n_hits", "prompt", "answer"), sink, batch_id)

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_question_answering(spark: SparkSession, root: str) -> DataFrame:
    """Questions answered as they arrive, each once across restarts."""
    base = work_dir(spark, "stream_question_answering")
    q = start_question_stream(spark, table_stream(spark, root, "asks"), root, f"{base}/sink", f"{base}/checkpoint")
    run_available(q)
    return read_batches(spark, f"{base}/sink", "ask_id BIGINT, question STRING, n_hits INT, prompt STRING, answer STRING")


def start_chat_stream(spark: SparkSession, turns: DataFrame, sink: str, checkpoint: str, with_hits: bool = False, trigger=None):
    """Answer chat turns as they arrive, carrying each session's context in keyed state.

    ``turns`` holds ``session_id, turn, question, sent_at`` (plus ``retrieved`` and
    ``hits`` with retrieval); a row with a null ``turn`` ends its session's input, so
    turns held behind a missing one are answered. State is checkpointed and nothing
    runs against a clock, so stops, restarts and pauses change no answer.
    """
    ship_package(spark)
    cols = ["session_id", "turn", "question", "sent_at"] + (["retrieved", "hits"] if with_hits else [])
    answered = turns.select(*cols).groupBy("session_id").transformWithStateInPandas(
        SessionAnswers(DigestGenerator(), with_hits), output_schema(with_hits), "append", "none"
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = answered.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    with keyed_state_store(spark):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def answer_whole_table(spark: SparkSession, turns: DataFrame, stored: DataFrame, base: str, with_hits: bool = False) -> DataFrame:
    """Stream ``turns`` to their end, then end every session of ``stored``, the same rows at rest.

    The ends arrive as files of a second source, read under the same checkpoint.
    """
    ends = f"{base}/ends"
    nothing = stored.limit(0)
    nothing.write.parquet(ends)
    rows = turns.unionByName(spark.readStream.schema(stored.schema).parquet(ends))
    run_available(start_chat_stream(spark, rows, f"{base}/sink", f"{base}/checkpoint-chat", with_hits))
    nothing.unionByName(stored.select("session_id").distinct(), allowMissingColumns=True).write.mode("append").parquet(ends)
    run_available(start_chat_stream(spark, rows, f"{base}/sink", f"{base}/checkpoint-chat", with_hits))
    return read_batches(spark, f"{base}/sink", output_schema(with_hits))


def stream_chat(spark: SparkSession, root: str) -> DataFrame:
    """Chat turns answered as they arrive, without retrieval, until each session's ``bye``."""
    turns = table_stream(spark, root, "chat_turns")
    return answer_whole_table(spark, turns, read_table(spark, root, "chat_turns"), work_dir(spark, "stream_chat"))


def start_retrieval_stream(spark: SparkSession, turns: DataFrame, root: str, sink: str, checkpoint: str, k: int = 10, trigger=None):
    """First stage of retrieval chat: each arriving turn with its top-k chunks as context text.

    Ranking needs a window, which a stream cannot hold, so it runs per micro-batch
    against the static corpus and feeds the stateful second stage through ``sink``.
    The corpus is embedded and checkpointed once when the stream starts.
    """
    corpus = checkpointed(chat_corpus(spark, root))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("session_id", "turn", "question", "sent_at").withColumn("_row", F.monotonically_increasing_id())
        qs = rows.withColumn("k", F.lit(int(k))).withColumn("q", F.coalesce("question", F.lit("")))
        qs = valid_vectors(embed_column(spread(qs.select("_row", "q", "k")), HashingEmbedder(128), "q", out_col="qvec", kind="query"), "qvec")
        hits = knn_join(qs, corpus, ["_row"], HIT_COLS, "qvec", "cvec", "k")
        ctx = assemble_context(rows, hits, qid="_row")
        out = ctx.select("session_id", "turn", "question", "sent_at", F.col("context").alias("retrieved"), F.col("n_hits").alias("hits"))
        write_batch(out, sink, batch_id)

    writer = turns.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_rag_chat(spark: SparkSession, root: str) -> DataFrame:
    """Chat turns answered as they arrive, each turn's top ten chunks joining the context first."""
    base = work_dir(spark, "stream_rag_chat")
    stage1 = start_retrieval_stream(spark, table_stream(spark, root, "chat_turns"), root, f"{base}/retrieved", f"{base}/checkpoint-retrieval")
    run_available(stage1)
    stored = spark.read.parquet(f"{base}/retrieved").drop("batch")
    retrieved = spark.readStream.schema(stored.schema).parquet(f"{base}/retrieved").select(stored.columns)
    return answer_whole_table(spark, retrieved, stored, base, with_hits=True)
