"""Backfilled and purged snapshots over small tables that are made up here, with results written by hand."""

import datetime as dt

from ragloom.plans.daily import snapshot_backfill
from ragloom.plans.index import removed_answers_purge

UTC = dt.timezone.utc


def answers(spark, root, rows):
    """Write ``(answer_id, text, ingested_at)`` rows as the answer table."""
    full = [(i, 1, text, 0, at, at) for i, text, at in rows]
    schema = "answer_id BIGINT, thread_id BIGINT, text STRING, votes BIGINT, posted_at TIMESTAMP, ingested_at TIMESTAMP"
    spark.createDataFrame(full, schema).write.parquet(f"{root}/answers.parquet")


def test_only_answers_removed_for_good_leave_the_snapshots(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 5, n, tzinfo=UTC)
    answers(spark, tmp_path, [(1, "fine", day(1)), (2, "was here", day(1)), (2, "[deleted]", day(2)), (3, "[removed]", day(1)),
                              (3, "restored", day(2)), (4, " [deleted]", day(1)), (5, None, day(1))])
    rows = [(dt.date(2025, 5, d), i, 0, "[deleted]", "embed-base-128", [float(i or 0)] * 128) for d in (3, 4) for i in (1, 2, 3, 4, 5, 6, None, 1)]
    schema = "exec_date DATE, answer_id BIGINT, chunk_no INT, chunk STRING, model STRING, embedding ARRAY<FLOAT>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/chunk_embeddings.parquet")
    got = [(r["exec_date"].day, r["answer_id"]) for r in removed_answers_purge(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(d, i) for d in (3, 4) for i in (1, 1, 3, 4, 5, 6, None)], key=str)


def test_missing_days_get_what_had_arrived_by_their_run(spark, tmp_path):
    start = dt.datetime(2025, 3, 2, 21, tzinfo=UTC)  # when the run of 3 March begins
    answers(spark, tmp_path, [(1, "game hardware", start - dt.timedelta(seconds=1)), (2, "hardware game", start),
                              (1, "game hardware", start + dt.timedelta(days=1)), (3, "game", start)])
    files = [f"llm/2025-03-04/llm_em.parquet/{name}" for name in ("part-0", "_SUCCESS")] + ["llm/2025-03-05/llm_em.parquet/part-0"]
    listing = spark.createDataFrame([(f, 1, start) for f in files], "key STRING, size BIGINT, last_modified TIMESTAMP")
    listing.write.parquet(f"{tmp_path}/store_listing.parquet")
    got = snapshot_backfill(spark, str(tmp_path), "2025-03-02", "2025-03-05")
    assert sorted((r["exec_date"].day, r["answer_id"]) for r in got.collect()) == [(3, 1), (5, 1), (5, 2)]
    written = {f.split("exec_date=")[1][:10] for f in got.inputFiles()}
    assert written == {"2025-03-02", "2025-03-03", "2025-03-05"}
