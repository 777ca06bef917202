"""Index loads, metadata checks and the throttled bulk loader, with in-process sinks."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ragloom.operators.index import ParquetIndex, index_entries


def _rows(spark, n, dim=2):
    data = [(i, 0, f"c{i}", [float(i), 1.0][:dim]) for i in range(n)]
    return spark.createDataFrame(data, "answer_id BIGINT, chunk_no INT, chunk STRING, embedding ARRAY<FLOAT>")


def test_merge_is_idempotent_and_append_duplicates(spark, tmp_path):
    rows = index_entries(_rows(spark, 5))
    merged = ParquetIndex(spark, str(tmp_path / "m"))
    merged.create("i", "m", 2)
    merged.load(rows, "merge")
    merged.load(rows, "merge")
    assert merged.entries().count() == 5
    appended = ParquetIndex(spark, str(tmp_path / "a"))
    appended.create("i", "m", 2)
    appended.load(rows, "append")
    appended.load(rows, "append")
    assert appended.entries().count() == 10


def test_merge_replaces_vectors_and_keeps_absent_entries(spark, tmp_path):
    index = ParquetIndex(spark, str(tmp_path / "m"))
    index.create("i", "m", 2)
    index.load(index_entries(_rows(spark, 3)), "merge")
    newer = _rows(spark, 2).withColumn("embedding", F.array(F.lit(9.0), F.lit(9.0)).cast("array<float>"))
    index.load(index_entries(newer), "merge")
    got = {r["answer_id"]: r["em"] for r in index.entries().collect()}
    assert got == {0: [9.0, 9.0], 1: [9.0, 9.0], 2: [2.0, 1.0]}
    index.load(index_entries(newer), "overwrite")
    assert index.entries().count() == 2


def test_a_different_dimension_or_model_is_rejected(spark, tmp_path):
    index = ParquetIndex(spark, str(tmp_path / "x"))
    index.create("i", "m", 2)
    with pytest.raises(ValueError):
        index.create("i", "m", 3)
    with pytest.raises(ValueError):
        index.create("i", "other", 2)


def test_actions_parse_and_carry_a_stable_id_when_asked(spark):
    import json

    from ragloom.operators.index import action_json

    rows = _rows(spark, 3).union(spark.createDataFrame([(None, None, "c", [0.5, -0.5])], "answer_id BIGINT, chunk_no INT, chunk STRING, embedding ARRAY<FLOAT>"))
    plain = [json.loads(r["action"]) for r in action_json(rows, "idx").collect()]
    assert all(set(a) == {"_index", "_source"} and set(a["_source"]) == {"em", "chunk"} for a in plain)
    assert [0.5, -0.49999] in [a["_source"]["em"] for a in plain]
    ids = [json.loads(r["action"])["_id"] for r in action_json(rows, "idx", with_id=True).collect()]
    again = [json.loads(r["action"])["_id"] for r in action_json(rows, "idx", with_id=True).collect()]
    assert sorted(ids) == sorted(again) and len(set(ids)) == 4


def test_cell_partitioned_index_searches_like_exact(spark, tmp_path):
    import os

    import numpy as np

    from ragloom.operators.search import knn_join

    rng = np.random.default_rng(9)
    data = [(i, 0, f"c{i}", [float(x) for x in rng.normal(size=6)]) for i in range(120)]
    rows = spark.createDataFrame(data, "answer_id BIGINT, chunk_no INT, chunk STRING, embedding ARRAY<FLOAT>")
    index = ParquetIndex(spark, str(tmp_path / "cells"))
    index.create("i", "m", 6)
    index.set_cells(np.array([r[3] for r in data[:4]]))
    index.load(index_entries(rows), "merge")
    index.load(index_entries(rows), "merge")
    assert index.entries().count() == 120
    assert any(name.startswith("cell=") for name in os.listdir(tmp_path / "cells" / "data" / "full=0"))
    queries = spark.createDataFrame([(q, 5, [float(x) for x in rng.normal(size=6)]) for q in range(10)], "qid BIGINT, k INT, qvec ARRAY<FLOAT>")
    probed = index.search(queries, ["qid"], n_probe=4)
    exact = knn_join(queries, index.entries(), ["qid"], ["answer_id", "chunk_no", "chunk"], "qvec", "em", "k")
    key = ["qid", "rank", "answer_id"]
    assert sorted(tuple(r[c] for c in key) for r in probed.collect()) == sorted(tuple(r[c] for c in key) for r in exact.collect())


def test_merges_cost_what_they_bring_and_are_folded_in_later(spark, tmp_path):
    import os

    from ragloom.operators.index import MERGES_KEPT

    index = ParquetIndex(spark, str(tmp_path / "i"))
    index.create("i", "m", 2)
    index.load(index_entries(_rows(spark, 50)), "append")
    index.load(index_entries(_rows(spark, 1)), "append")  # a copy of entry 0, which a merge replaces
    for n in range(MERGES_KEPT + 1):
        newer = _rows(spark, 2).withColumn("embedding", F.array(F.lit(float(n)), F.lit(2.0)).cast("array<float>"))
        index.load(index_entries(newer), "merge")
        if n == 0:
            assert spark.read.parquet(str(tmp_path / "i" / "data" / "merge=1")).count() == 2
        got = sorted((r["answer_id"], r["em"]) for r in index.entries().collect())
        assert len(got) == 50 and got[:3] == [(0, [n, 2.0]), (1, [n, 2.0]), (2, [2.0, 1.0])]
    assert f"full={MERGES_KEPT + 2}" in os.listdir(tmp_path / "i" / "data") and len(index._loads()) == 1


@pytest.mark.parametrize("cells", [None, [[1.0, 0.0], [0.0, 1.0]]], ids=["plain", "cells"])
def test_a_repair_writes_only_what_differs(spark, tmp_path, cells):
    schema = "answer_id BIGINT, chunk_no INT, chunk STRING, em ARRAY<DOUBLE>"
    index = ParquetIndex(spark, str(tmp_path / "index"))
    index.create("t", "m", 2)
    if cells:
        index.set_cells(cells)
    right, twice, moved = (1, 0, "right", [1.0, 0.0]), (None, None, "twice", [0.0, 1.0]), (3, 0, "moved", [1.0, 1.0])
    held = [right, twice, twice, moved, (3, 0, "moved", [5.0, 1.0]), (4, 0, "gone", [1.0, 0.0]), (4, 0, "gone", [1.0, 0.0])]
    index.load(spark.createDataFrame(held, schema), "append")
    wanted = [right, twice, moved, (5, 0, "lost", [2.0, 1.0])]
    writes = index.repair(spark.createDataFrame(wanted, schema))
    assert {(r["chunk"], r["copies"], r["action"]) for r in writes.collect()} == {
        ("twice", 2, "trim"), ("moved", 2, "replace"), ("gone", 2, "delete"), ("lost", 0, "insert")}
    assert spark.read.parquet(f"{index.uri}/data/merge=1").count() == 4
    assert sorted(map(tuple, index.entries().collect()), key=str) == sorted(wanted, key=str)
    assert index.repair(spark.createDataFrame(wanted, schema)).isEmpty()
    assert index.repair(spark.createDataFrame([], schema)).count() == 4 and index.entries().isEmpty()
