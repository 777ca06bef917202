"""The index of compressed vectors: cells, recall, and what a search reads."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragloom.operators import coded_index
from ragloom.operators.coded_index import CodedIndex
from ragloom.operators.search import knn_join


@pytest.fixture(scope="module")
def clustered(spark):
    """2,400 vectors around 60 centres, 300 copies of one vector, and questions near some of them."""
    draw = np.random.default_rng(3)
    centre = draw.normal(size=(60, 16))
    rows = [(i, None if i % 50 == 0 else i % 3, f"chunk {i}", (centre[i % 60] + 0.3 * draw.normal(size=16)).tolist()) for i in range(2400)]
    rows += [(10_000 + i, 0, "Thanks!", centre[0].tolist()) for i in range(300)]
    asks = [(i, 10 if i % 7 else 3, (centre[i % 60] + 0.3 * draw.normal(size=16)).tolist()) for i in range(90)] + [(500, 0, centre[0].tolist())]
    vectors = spark.createDataFrame(rows, "answer_id bigint, chunk_no int, chunk string, v array<float>")
    return vectors, spark.createDataFrame(asks, "ask_id bigint, k int, qvec array<float>")


IDS = ["answer_id", "chunk_no", "chunk"]


@pytest.fixture(scope="module")
def index(spark, clustered, tmp_path_factory):
    found = CodedIndex(spark, str(tmp_path_factory.mktemp("index") / "i"))
    assert not found.complete
    found.build(clustered[0], IDS, "v", clustered[1], cell_rows=100)
    assert found.complete
    return found


def test_every_vector_has_one_cell_and_cells_are_small(index, clustered):
    entries = index.read("entries")
    assert entries.count() == clustered[0].count() == entries.select("answer_id").distinct().count()
    sizes = {r["cell"]: r["count"] for r in entries.groupBy("cell").count().collect()}
    copies = {r["cell"] for r in entries.filter("chunk = 'Thanks!'").select("cell").distinct().collect()}
    assert len(copies) == 1 and all(n <= 100 for cell, n in sizes.items() if cell not in copies)
    assert set(sizes) <= {r["cell"] for r in index.read("cells").collect()}


def test_recall_against_exact_search(index, clustered):
    vectors, asks = clustered
    exact = {(r["ask_id"], r["answer_id"]) for r in knn_join(asks, vectors, ["ask_id"], IDS, "qvec", "v", "k").collect()}
    hits = index.search(asks, "ask_id", IDS).collect()
    assert len({(r["ask_id"], r["answer_id"]) for r in hits} & exact) >= 0.9 * len(exact)
    ranks, stored = {}, {r["answer_id"]: np.array(r["v"]) for r in vectors.collect()}
    asked = {r["ask_id"]: (np.array(r["qvec"]), r["k"]) for r in asks.collect()}
    for r in sorted(hits, key=lambda r: (r["ask_id"], r["rank"])):
        q, v = asked[r["ask_id"]][0], stored[r["answer_id"]]
        assert abs(r["cosine"] - q @ v / np.linalg.norm(q) / np.linalg.norm(v)) < 1e-9
        ranks.setdefault(r["ask_id"], []).append((r["rank"], -r["cosine"]))
    assert 500 not in ranks and all([x[0] for x in own] == list(range(1, len(own) + 1)) and own == sorted(own) for own in ranks.values())
    assert all(len(own) <= asked[ask][1] for ask, own in ranks.items())


def test_one_question_reads_only_its_cells(index, clustered):
    one = clustered[1].filter("ask_id = 5").withColumn("ask", F.lit(1).cast("bigint"))
    near = index.nearest(one, 2)
    read = index.entries_of(near)
    assert 0 < read.count() <= 200 < index.read("entries").count()
    assert len(read.inputFiles()) > 0 and "PartitionFilters: [branch" in read._jdf.queryExecution().toString()


def test_exact_search_skips_cells_and_finds_the_same(index, clustered):
    vectors, asks = clustered
    hits = lambda df: {(r["ask_id"], r["rank"], r["answer_id"]) for r in df.collect()}
    assert hits(index.search_exactly(asks, "ask_id", IDS)) == hits(knn_join(asks, vectors, ["ask_id"], IDS, "qvec", "v", "k"))
    compared = index.open_cells(asks, "ask_id", IDS).join(index.read("entries").select("cell"), "cell").count()
    assert compared < 0.5 * asks.filter("k > 0").count() * vectors.count()


def test_distributed_search_for_cells_matches_the_shared_one(index, clustered, monkeypatch):
    asks = clustered[1].withColumn("ask", F.col("ask_id"))
    found = lambda: {(r["ask"], r["place"], r["cell"]) for r in index.nearest(asks, 3).collect()}
    shared = found()
    monkeypatch.setattr(coded_index, "SHARED_CELLS", 5)
    assert found() == shared


def test_small_tables_are_one_cell(spark, clustered, tmp_path):
    small = CodedIndex(spark, str(tmp_path / "small"))
    small.build(clustered[0].filter("answer_id < 5"), IDS, "v")
    hits = small.search(clustered[1], "ask_id", IDS).collect()
    assert len(hits) == sum(min(5, r["k"]) for r in clustered[1].collect())
    none = CodedIndex(spark, str(tmp_path / "none"))
    none.build(clustered[0].limit(0), IDS, "v")
    assert none.search(clustered[1], "ask_id", IDS).count() == 0


def test_vectors_do_not_travel_with_candidates(index, clustered, capsys):
    index.search(clustered[1], "ask_id", IDS).explain()
    after_the_cells = capsys.readouterr().out.split("FlatMapCoGroupsInArrow")[0]
    assert "Exchange" in after_the_cells and "qvec" not in after_the_cells and "vector" not in after_the_cells
