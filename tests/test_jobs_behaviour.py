"""Behaviour of whole jobs: failures they must raise and reruns that must change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from ragloom.plans import daily, embedding, index
from tests.oracle import data_dir


def test_a_null_chunk_fails_conform(spark, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    snap = spark.read.parquet(os.path.join(data_dir("sf0.001"), "chunk_embeddings.parquet"))
    snap.withColumn("chunk", F.when(F.col("chunk_no") == 0, F.lit(None)).otherwise(F.col("chunk"))).write.parquet(
        str(root / "chunk_embeddings.parquet")
    )
    with pytest.raises(Exception, match="snapshot row without chunk text"):
        index.conform_embeddings(spark, str(root)).collect()


def test_embedding_job_requires_its_arguments(spark):
    with pytest.raises(ValueError):
        embedding.run_embedding_job(spark, "", "/x", "2025-05-31")
    with pytest.raises(ValueError):
        embedding.run_embedding_job(spark, "/x", "/y", "")


def test_rerunning_a_date_changes_nothing(spark, tmp_path):
    corpus = os.path.join(data_dir("sf0.01"), "answers.parquet")
    base = str(tmp_path / "run")
    first = daily.run_daily(spark, corpus, base, "2025-05-31").entries()
    before = sorted((r["answer_id"], r["chunk_no"], r["chunk"], tuple(r["em"])) for r in first.collect())
    snap_before = spark.read.parquet(f"{base}/llm/2025-05-31/llm_em.parquet").count()
    again = daily.run_daily(spark, corpus, base, "2025-05-31").entries()
    after = sorted((r["answer_id"], r["chunk_no"], r["chunk"], tuple(r["em"])) for r in again.collect())
    assert before == after and len(before) > 0
    assert spark.read.parquet(f"{base}/llm/2025-05-31/llm_em.parquet").count() == snap_before


def test_an_empty_result_replaces_a_date(spark, tmp_path):
    from ragloom.sources.snapshots import read_snapshot_table, write_snapshot_date

    snap = spark.read.parquet(os.path.join(data_dir("sf0.001"), "chunk_embeddings.parquet"))
    table = str(tmp_path / "snaps")
    snap.write.partitionBy("exec_date").parquet(table)
    write_snapshot_date(snap.limit(0), table, "2025-05-31")
    dates = {r[0].isoformat() for r in read_snapshot_table(spark, table).select("exec_date").distinct().collect()}
    assert "2025-05-31" not in dates and "2025-05-30" in dates


def test_daily_run_can_partition_its_index_by_cell(spark, tmp_path):
    corpus = os.path.join(data_dir("sf0.01"), "answers.parquet")
    base = str(tmp_path / "run")
    with_cells = daily.run_daily(spark, corpus, base, "2025-05-31", cells=4)
    assert with_cells.centroids() is not None and len(with_cells.centroids()) == 4
    plain = daily.run_daily(spark, corpus, str(tmp_path / "plain"), "2025-05-31")

    def key(r):
        return (r["answer_id"], r["chunk_no"], r["chunk"], tuple(r["em"]))

    assert sorted(map(key, with_cells.entries().collect())) == sorted(map(key, plain.entries().collect()))
