"""Streams fed file by file, stopped and restarted, equal their batch forms."""

import datetime as dt
import re

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor
from ragloom.plans.embedding import snapshot_rows
from ragloom.operators.answers import latest_versions
from ragloom.streaming import merged
from ragloom.streaming.jobs import (embedded_chunks, start_answer_sync_stream, start_embed_stream,
                                    start_index_upsert_stream, synced_chunks, upserted_entries)
from ragloom.streaming.runner import keyed_state_store, read_batches, run_available, table_stream, write_batch

CHAT = "session_id BIGINT, turn INT, question STRING, reply STRING, sent_at TIMESTAMP"


def _t(s):
    return dt.datetime(2025, 3, 1) + dt.timedelta(seconds=s)


def test_embed_stream_adds_nothing_for_repeats(spark, tmp_path):
    src = tmp_path / "src"
    schema = "answer_id BIGINT, thread_id BIGINT, text STRING, votes BIGINT, posted_at TIMESTAMP, ingested_at TIMESTAMP"
    a = [(1, 9, "game hardware one", 1, _t(0), _t(1)), (2, 9, "no keywords", 0, _t(0), _t(1))]
    b = [(1, 9, "game hardware one", 5, _t(0), _t(50)), (3, 9, "hardware and game " * 60, 0, _t(0), _t(60))]
    c = [(3, 9, "hardware and game " * 60, 0, _t(0), _t(70)), (4, 9, None, 0, _t(0), _t(70))]
    spark.createDataFrame(a, schema).coalesce(1).write.parquet(str(src / "answers.parquet"))
    spark.createDataFrame(b, schema).coalesce(1).write.mode("append").parquet(str(src / "answers.parquet"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_available(start_embed_stream(spark, table_stream(spark, str(src), "answers", max_files=1), sink, ckpt))
    spark.createDataFrame(c, schema).coalesce(1).write.mode("append").parquet(str(src / "answers.parquet"))
    run_available(start_embed_stream(spark, table_stream(spark, str(src), "answers", max_files=1), sink, ckpt))
    got = sorted((r["answer_id"], r["chunk_no"], r["chunk"], tuple(r["embedding"])) for r in embedded_chunks(spark, sink).read().collect())
    batch = snapshot_rows(spark.createDataFrame(a + b + c, schema), "2025-05-31").dropDuplicates(["answer_id", "chunk_no", "chunk"])
    want = sorted((r["answer_id"], r["chunk_no"], r["chunk"], tuple(r["embedding"])) for r in batch.collect())
    assert got == want and len(got) == 4


ANSWERS = "answer_id BIGINT, thread_id BIGINT, text STRING, votes BIGINT, posted_at TIMESTAMP, ingested_at TIMESTAMP"
G, LONG = "game hardware ", "hardware and game " * 60


def arrivals():
    """Made-up arrivals, one list a micro-batch: edits, deletions, late older versions, re-crawls, ties and repeats."""
    version = lambda i, text, at, votes=0: (i, 9, text, votes, _t(0), _t(at))
    return [
        [version(1, G + "old", 1), version(2, LONG, 1), version(3, G + "stays", 1), version(2_000_001, G + "far", 1)],
        [version(1, G + "new", 5), version(2, "[deleted]", 5), version(3, G + "stays", 9, 7), version(4, G + "newest", 8)],
        [version(2, LONG + "late", 3), version(4, G + "older", 2), version(1, G + "new", 5), version(5, None, 1), version(6, LONG, 1)],
        [version(2_000_001, "no such words", 6), version(5, G + "back", 7), version(6, G + "short", 2), version(7, G + "b", 1), version(7, G + "a", 1)],
        [version(7, G + "a", 1), version(3, G + "hidden votes", 9, None), version(6, LONG, 1)],
    ]


def stream_in_parts(spark, folder, table, parts, schema, start):
    """Let each part arrive as a file of its own and restart the stream after every second one."""
    for n, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder / f"{table}.parquet"))
        if n % 2 or n == len(parts) - 1:
            run_available(start(table_stream(spark, str(folder), table, max_files=1)))


def test_synced_chunks_are_those_of_current_answers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "MERGE_EVERY", 2)
    parts = arrivals()
    everything = latest_versions(spark.createDataFrame([row for part in parts for row in part], ANSWERS))
    columns = ["answer_id", "chunk_no", "chunk", "embedding"]
    want = sorted(map(tuple, snapshot_rows(everything, "2025-05-31").select(columns).collect()))
    assert {row[0] for row in want} == {1, 3, 4, 5, 6, 7}
    for name, order in (("forward", parts), ("backward", parts[::-1])):
        uri, checkpoint = str(tmp_path / name / "answers"), str(tmp_path / name / "checkpoint")
        stream_in_parts(spark, tmp_path / name, "answers", order, ANSWERS, lambda source: start_answer_sync_stream(spark, source, uri, checkpoint))
        assert sorted(map(tuple, synced_chunks(spark, uri).select(columns).collect())) == want
        assert any(folder.name.endswith("-merged") for folder in (tmp_path / name / "answers").iterdir())


def test_lookups_read_only_the_blocks_of_the_answers(spark, tmp_path):
    table = merged.MergedTable(spark, str(tmp_path / "t"), "answer_id BIGINT, word STRING", lambda rows: rows.distinct())
    rows = lambda *ids: spark.createDataFrame([(i, "w") for i in ids], "answer_id BIGINT, word STRING")
    table.write(rows(1, 2, 5_000_000, None), 0)
    table.write(rows(3, 5_000_001), 1)
    table.write(rows(3, 5_000_002), 1)  # the same batch once more
    assert sorted(r[0] or 0 for r in table.read().collect()) == [0, 1, 2, 3, 5_000_000, 5_000_002]
    assert sorted(r[0] for r in table.read(answers=rows(7)).collect()) == [1, 2, 3]
    assert [r[0] for r in table.read(before=1, answers=rows(None, 9_000_000)).collect()] == [None]
    plan = table.read(answers=rows(7))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*block#\d+L? (= 0|IN \(0\))", plan)


def test_upserted_entries_keep_the_newest_date_in_any_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "MERGE_EVERY", 2)
    entry = lambda day, i, value: (dt.date(2025, 5, day), i, 0, "c", "embed-base-128", [value] * 128)
    parts = [[entry(2, 1, 2.0), entry(1, None, 1.0)], [entry(1, 1, 1.0), entry(1, 2, 1.0)], [entry(3, 2, 3.0), entry(3, 2, 4.0)], [entry(2, None, 5.0)]]
    schema = "exec_date DATE, answer_id BIGINT, chunk_no INT, chunk STRING, model STRING, embedding ARRAY<FLOAT>"
    uri, checkpoint = str(tmp_path / "index"), str(tmp_path / "checkpoint")
    stream_in_parts(spark, tmp_path, "chunk_embeddings", parts, schema, lambda source: start_index_upsert_stream(spark, source, uri, checkpoint))
    assert {(r["answer_id"], r["exec_date"].day, r["em"][0]) for r in upserted_entries(spark, uri).read().collect()} == {(1, 2, 2.0), (2, 3, 4.0), (None, 2, 5.0)}


class _RowsPerFrame(StatefulProcessor):
    """Says how many rows each frame brought."""

    def init(self, handle):
        pass

    def handleInputRows(self, key, rows, timerValues):
        yield pd.DataFrame({"rows": [len(frame) for frame in rows]})

    def close(self):
        pass


def test_stateful_tasks_take_long_texts_in_small_batches(spark, tmp_path):
    """A session's turns with long retrieved texts, made up for the test, don't reach Python all at once."""
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    spark.range(0, 200, 1, 1).selectExpr("1L AS session_id", "repeat('x', 100000) AS retrieved").write.parquet(f"{tmp_path}/turns")
    turns = spark.readStream.schema("session_id BIGINT, retrieved STRING").parquet(f"{tmp_path}/turns")
    counted = turns.groupBy("session_id").transformWithStateInPandas(_RowsPerFrame(), "rows BIGINT", "append", "none")
    writer = counted.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, f"{tmp_path}/sink", batch_id))
    with keyed_state_store(spark):
        query = writer.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    run_available(query)
    frames = [r["rows"] for r in read_batches(spark, f"{tmp_path}/sink", "rows BIGINT").collect()]
    assert sum(frames) == 200 and max(frames) <= 40
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
