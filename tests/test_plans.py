"""Physical plan shapes: filters and columns reach the scan, search never pairs rows up front."""

import re

from ragloom.plans import corpus, search
from tests.oracle import data_dir


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_keyword_filter_is_pushed_and_columns_pruned(spark, capsys):
    plan = _plan(corpus.keyword_filter(spark, data_dir()), capsys)
    assert "StringContains(text,game)" in plan and "StringContains(text,hardware)" in plan
    assert "ReadSchema: struct<answer_id:bigint,thread_id:bigint,text:string>" in plan


def test_snapshot_date_reaches_the_scan(spark, capsys):
    plan = _plan(search.snapshot_candidates(spark, data_dir()), capsys)
    assert "EqualTo(exec_date," in plan and "EqualTo(model,embed-base-128)" in plan


def test_exact_search_has_no_cartesian_or_nested_loop(spark, capsys):
    plan = _plan(search.knn_exact(spark, data_dir()), capsys)
    assert "FlatMapCoGroupsInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_embedding_job_filters_at_the_scan_before_deduplicating(spark, capsys):
    import os

    from ragloom.plans.embedding import snapshot_rows

    answers = spark.read.parquet(os.path.join(data_dir(), "answers.parquet"))
    plan = _plan(snapshot_rows(answers, "2025-05-31"), capsys)
    assert "StringContains(text,game)" in plan and "StringContains(text,hardware)" in plan
    assert "ReadSchema: struct<answer_id:bigint,text:string>" in plan
    numbers = {name: int(n) for n, name in re.findall(r"^\((\d+)\) (\w+)", plan, re.M)[::-1]}
    assert numbers["Filter"] < numbers["HashAggregate"]
