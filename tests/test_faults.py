"""Faults that once lost, repeated or miscounted something, each on small built rows."""

import datetime as dt
import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragloom.functions.vectors import quantize
from ragloom.operators.embed import embed_column, spread
from ragloom.operators.logs import parse_events
from ragloom.operators.models import HashingEmbedder
from ragloom.operators.search import knn_join
from ragloom.plans import corpus, search
from ragloom.plans.daily import RunLock
from ragloom.plans.embedding import incremental_snapshot, snapshot_rows
from ragloom.sources.storage import write_text

ANSWERS = "answer_id BIGINT, thread_id BIGINT, text STRING, votes BIGINT, posted_at TIMESTAMP, ingested_at TIMESTAMP"


def test_large_components_are_quantised(spark):
    df = spark.createDataFrame([([1e20, -1e20, 0.123456, -0.5],)], "v ARRAY<DOUBLE>")
    for mode, half in (("trunc", -0.49999), ("half_up", -0.5)):
        assert df.select(quantize("v", mode).alias("q")).first()["q"] == [1e20, -1e20, 0.12346, half]


def test_a_log_line_with_a_trailing_break_does_not_count(spark):
    t = dt.datetime(2025, 3, 1)
    lines = ["Indexed 5 for partition 1", "Indexed 5 for partition 2\n", "Totally 9 embeddings to index\r\n"]
    log = spark.createDataFrame([("app", "1", t, line) for line in lines], "app_id STRING, executor_id STRING, logged_at TIMESTAMP, line STRING")
    assert [(r["kind"], r["partition"]) for r in parse_events(log).collect()] == [("batch", 1)]


def test_answers_are_late_only_for_the_first_run_after_posting(spark, tmp_path):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    rows = [(1, 1, "x", 0, at(1, 20), at(1, 20)), (2, 1, "x", 0, at(1, 20), at(1, 21)),  # run at 21:00 on day 1
            (3, 1, "x", 0, at(1, 22), at(2, 20)), (4, 1, "x", 0, at(1, 22), at(2, 22))]  # run at 21:00 on day 2
    spark.createDataFrame(rows, ANSWERS).write.parquet(f"{tmp_path}/answers.parquet")
    assert [tuple(r)[1:3] for r in corpus.late_arrivals(spark, str(tmp_path)).collect()] == [(4, 2)]


def test_a_lock_is_renewed_and_only_removed_by_its_holder(spark, tmp_path):
    uri, tick = f"file://{tmp_path}/run.lock", dt.timedelta(seconds=0.2)
    with RunLock(spark, uri, stale_after=dt.timedelta(seconds=1.5), renewed_every=tick):
        time.sleep(2)
        with pytest.raises(RuntimeError):
            RunLock(spark, uri, stale_after=dt.timedelta(seconds=1.5)).__enter__()
    assert not os.path.exists(tmp_path / "run.lock")
    with RunLock(spark, uri):
        write_text(spark, uri, "someone else", overwrite=True)
    assert (tmp_path / "run.lock").read_text() == "someone else"


def test_only_one_of_many_writers_creates_a_file(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for n in range(50):
            created = list(pool.map(lambda text: write_text(spark, str(tmp_path / f"{n}" / "mark"), text), "abcdefgh"))
            assert created.count(True) == 1
            assert (tmp_path / f"{n}" / "mark").read_text() == "abcdefgh"[created.index(True)]


def test_one_run_takes_over_a_dead_lock(spark, tmp_path):
    uri, moment = str(tmp_path / "run.lock"), dt.timedelta(seconds=1)
    write_text(spark, uri, "dead run")
    time.sleep(1.5)
    start, entered, refused = threading.Barrier(6), [], []

    def run():
        lock = RunLock(spark, uri, stale_after=moment, renewed_every=dt.timedelta(seconds=0.2))
        start.wait()
        try:
            entered.append(lock.__enter__())
        except RuntimeError as error:
            refused.append(error)

    runs = [threading.Thread(target=run) for _ in range(6)]
    [r.start() for r in runs]
    [r.join() for r in runs]
    assert len(entered) == 1 and len(refused) == 5
    entered[0].check()
    write_text(spark, uri, "someone else", overwrite=True)
    with pytest.raises(RuntimeError):
        entered[0].check()
    entered[0].__exit__()


class CountingEmbedder(HashingEmbedder):
    """Counts embedded texts in a file that all workers append to."""

    def __init__(self, path):
        super().__init__(8)
        self.path = path

    def embed(self, texts, kind="text"):
        with open(self.path, "a") as out:
            out.write("x" * len(texts))
        return super().embed(texts, kind)


def embedded_texts(path):
    return os.path.getsize(path) if os.path.exists(path) else 0


def test_spreading_rows_runs_nothing_and_embeds_once(spark, tmp_path):
    path = str(tmp_path / "count")
    rows = embed_column(spark.range(20).selectExpr("cast(id AS string) AS t").groupBy("t").count(), CountingEmbedder(path), "t")
    later = spread(rows.distinct())
    assert embedded_texts(path) == 0
    later.write.format("noop").mode("overwrite").save()
    assert embedded_texts(path) == 20


def test_an_incremental_snapshot_embeds_each_missing_chunk_once(spark, tmp_path):
    t = dt.datetime(2025, 3, 1)
    answers = spark.createDataFrame([(k, 1, f"game hardware {k}", 0, t, t) for k in range(12)], ANSWERS)
    previous = snapshot_rows(answers.filter("answer_id < 5"), "2025-03-01", embedder=HashingEmbedder(8))
    embedded, snapshot = incremental_snapshot(answers, previous, "2025-03-02", embedder=CountingEmbedder(str(tmp_path / "count")))
    assert (embedded.count(), snapshot.count()) == (7, 12)
    snapshot.write.format("noop").mode("overwrite").save()
    assert embedded_texts(tmp_path / "count") == 7


def test_a_question_without_tokens_or_hits_wanted_finds_nothing(spark, sf001):
    assert search.top_k_similar(spark, sf001, "?!").count() == search.top_k_similar(spark, sf001, k=-1).count() == 0
    three = [tuple(r) for r in search.top_k_similar(spark, sf001, " Choices  OF gaming PC", 3).orderBy("rank").collect()]
    assert three == [tuple(r) for r in search.top_k_similar(spark, sf001).orderBy("rank").limit(3).collect()]


def test_one_large_request_beside_ordinary_ones(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(6000, 16))
    index = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id BIGINT, cvec ARRAY<DOUBLE>")
    wanted = {q: 5000 if q == 7 else 3 for q in range(40)}
    asked = spark.createDataFrame([(q, k, vectors[q].tolist()) for q, k in wanted.items()], "q BIGINT, k INT, qvec ARRAY<DOUBLE>")
    hits = knn_join(asked, index, ["q"], ["id"], "qvec", "cvec", "k")
    assert {r["q"]: r["n"] for r in hits.groupBy("q").agg(F.count("*").alias("n")).collect()} == wanted
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    best = np.argsort(-(unit @ unit[7]))[:5000]
    assert [r["id"] for r in hits.filter("q = 7").orderBy("rank").collect()] == best.tolist()
