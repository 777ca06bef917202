"""The command-line entry runs jobs by name and the embedding job by its arguments."""

import os

import pytest

from ragloom import cli
from tests.oracle import data_dir


def test_named_job_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "kw")
    assert cli.main(["job", "keyword_filter", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(data_dir("sf0.001"), "answers.parquet")).filter(
        "text like '%game%' and text like '%hardware%'").count()


def test_embed_requires_its_arguments():
    with pytest.raises(SystemExit):
        cli.main(["embed", "--exec_date", "2025-05-31"])


def test_embed_writes_a_snapshot(spark, tmp_path):
    out = str(tmp_path / "snap")
    cli.main(["embed", "--exec_date", "2025-05-31", "--input_object_path", os.path.join(data_dir("sf0.001"), "answers.parquet"),
              "--output_object_path", out])
    snap = spark.read.parquet(out)
    assert snap.columns == ["answer_id", "chunk_no", "chunk", "embedding", "exec_date"] and snap.count() > 0


def test_every_registered_job_is_reachable():
    names = cli.jobs()
    assert {"knn_exact", "stream_chat", "answer_embedding_job", "file_inventory"} <= set(names)


def test_load_and_daily_commands(spark, tmp_path):
    from ragloom.operators.index import ParquetIndex

    index_path = str(tmp_path / "index")
    cli.main(["load", "--exec_date", "2025-05-31", "--tables", data_dir("sf0.001"), "--index_path", index_path])
    assert ParquetIndex(spark, index_path).entries().count() > 0
    base = str(tmp_path / "daily")
    cli.main(["daily", "--exec_date", "2025-05-31", "--input_object_path", os.path.join(data_dir("sf0.01"), "answers.parquet"),
              "--base_path", base])
    assert ParquetIndex(spark, f"{base}/index").entries().count() > 0
