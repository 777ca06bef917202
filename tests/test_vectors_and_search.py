"""Vector functions, exact and cell-probing search on small built rows."""

import numpy as np
import pandas as pd
import pytest

from ragloom.functions.vectors import quantize, similarity_score
from ragloom.operators.cells import assign_cells, train_cells
from ragloom.operators.search import knn_cells, knn_join, top_k_similar, valid_vectors


def test_quantize_trunc_and_half_up(spark):
    xs = [0.123456, -0.123456, 0.5, -0.5, -0.00001, 0.0]
    df = spark.createDataFrame([(xs,)], "v ARRAY<FLOAT>")
    trunc = df.select(quantize("v", "trunc").alias("q")).first()["q"]
    half = df.select(quantize("v", "half_up").alias("q")).first()["q"]
    assert trunc == [0.12346, -0.12345, 0.5, -0.49999, 0.0, 0.0]
    assert half == [0.12346, -0.12346, 0.5, -0.5, -0.00001, 0.0]
    assert all(np.copysign(1.0, x) > 0 for x in trunc if x == 0)


def test_quantize_keeps_null_and_empty_and_drops_non_finite(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [1.0, float("nan")]), (4, [float("inf")])], "i INT, v ARRAY<FLOAT>")
    got = {r["i"]: r["q"] for r in df.select("i", quantize("v").alias("q")).collect()}
    assert got == {1: None, 2: [], 3: None, 4: None}


def _fixture(spark):
    rows = [(6, [1.0, 0.0]), (1, [2.0, 0.0]), (0, [1.0, 0.0]), (4, [3.0, 4.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0]), (5, [0.0, 0.0])]
    return spark.createDataFrame(rows, "id BIGINT, cvec ARRAY<FLOAT>")


def test_exact_search_orders_ties_by_higher_id_and_skips_zero_norm(spark):
    corpus = valid_vectors(_fixture(spark), "cvec")
    q = spark.createDataFrame([(1, 10, [1.0, 0.0])], "qid BIGINT, k INT, qvec ARRAY<FLOAT>")
    hits = knn_join(q, corpus, ["qid"], ["id"], "qvec", "cvec", "k").withColumn("score", similarity_score("cosine"))
    got = [(r["rank"], r["id"], round(r["cosine"], 6), r["score"]) for r in hits.orderBy("rank").collect()]
    assert got == [(1, 6, 1.0, 1.0), (2, 1, 1.0, 1.0), (3, 0, 1.0, 1.0), (4, 4, 0.6, 0.8), (5, 2, 0.0, 0.5), (6, 3, -1.0, 0.0)]


def test_single_question_top_k_matches(spark):
    got = [r["id"] for r in top_k_similar(_fixture(spark), [1.0, 0.0], 3, cid=["id"], cvec="cvec").collect()]
    assert got == [6, 1, 0]


def test_k_zero_or_negative_gives_nothing(spark):
    corpus = valid_vectors(_fixture(spark), "cvec")
    q = spark.createDataFrame([(1, 0, [1.0, 0.0]), (2, -3, [1.0, 0.0])], "qid BIGINT, k INT, qvec ARRAY<FLOAT>")
    assert knn_join(q, corpus, ["qid"], ["id"], "qvec", "cvec", "k").count() == 0


@pytest.fixture(scope="module")
def random_sets(spark):
    rng = np.random.default_rng(3)
    c = [(int(i), [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    c += [(300 + i, c[i][1]) for i in range(20)]
    q = [(int(i), 5, [float(x) for x in rng.normal(size=8)]) for i in range(40)]
    corpus = spark.createDataFrame(c, "id BIGINT, cvec ARRAY<FLOAT>")
    queries = spark.createDataFrame(q, "qid BIGINT, k INT, qvec ARRAY<FLOAT>")
    return queries, corpus


def _brute(queries, corpus):
    out = set()
    cs = [(r["id"], np.array(r["cvec"], dtype=np.float64)) for r in corpus.collect()]
    for r in queries.collect():
        qv = np.array(r["qvec"], dtype=np.float64)
        scored = sorted(((float(qv @ v / (np.linalg.norm(qv) * np.linalg.norm(v))), i) for i, v in cs), reverse=True)
        out |= {(r["qid"], rank + 1, i) for rank, (_, i) in enumerate(scored[: r["k"]])}
    return out


def test_blocked_search_equals_brute_force_for_any_block_size(spark, random_sets):
    queries, corpus = random_sets
    want = _brute(queries, corpus)
    for block in [65536, 13, 60]:
        hits = knn_join(queries, corpus, ["qid"], ["id"], "qvec", "cvec", "k", max_block=block)
        assert {(r["qid"], r["rank"], r["id"]) for r in hits.collect()} == want


def test_kernel_sub_blocks_keep_ties_exact():
    from ragloom.operators.search import _kernel

    rng = np.random.default_rng(5)
    base = rng.normal(size=(50, 4))
    corpus = pd.DataFrame({"tie": np.arange(200)[::-1], "cvec": list(np.repeat(base, 4, axis=0))})
    queries = pd.DataFrame({"qid": [1, 2], "k": [7, 30], "qvec": list(rng.normal(size=(2, 4)))})
    cols = ["qid", "k", "tie", "cosine"]
    small = _kernel(["qid"], "tie", "qvec", "cvec", "k", cols, q_rows=1, c_rows=9)(queries, corpus)
    whole = _kernel(["qid"], "tie", "qvec", "cvec", "k", cols, q_rows=1024, c_rows=100000)(queries, corpus)
    assert small[["qid", "tie"]].values.tolist() == whole[["qid", "tie"]].values.tolist()
    for q, k in [(1, 7), (2, 30)]:
        got = small[small.qid == q]
        assert len(got) == k
        cos = got.cosine.to_numpy()
        assert np.all(np.diff(cos) <= 1e-12)
        same = np.isclose(np.diff(cos), 0, atol=1e-12)
        assert np.all(np.diff(got.tie.to_numpy())[same] > 0)


def test_comparing_blocks_takes_little_memory():
    """Beside its input a comparison holds a few small matrices, however many vectors are equal."""
    import tracemalloc

    from ragloom.operators.search import _kernel

    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(16384, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    corpus = pd.DataFrame({"tie": np.arange(len(vectors)), "cvec": list(vectors)})
    queries = pd.DataFrame({"qid": np.arange(1024), "k": 10, "qvec": list(vectors[:1024])})
    tracemalloc.start()
    try:
        found = _kernel(["qid"], "tie", "qvec", "cvec", "k", ["qid", "k", "tie", "cosine"])(queries, corpus)
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
    assert found[found.qid == 0].tie.tolist() == list(range(0, 30, 3))


def test_block_pairs_are_not_merged_into_few_tasks(spark, random_sets, capsys):
    queries, corpus = random_sets
    knn_join(queries, corpus, ["qid"], ["id"], "qvec", "cvec", "k", max_block=60).explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2


def test_rows_are_repeated_for_few_cells_at_once():
    from ragloom.operators.search import _ROWS, repeated_rows

    rows, cells = np.repeat(np.arange(30), 1000), np.tile(np.arange(1000), 30)
    parts = list(repeated_rows(pd.DataFrame({"id": np.arange(30)}), rows, {"cell": cells}))
    assert max(map(len, parts)) <= _ROWS
    whole = pd.concat(parts)
    assert whole.id.tolist() == rows.tolist() and whole.cell.tolist() == cells.tolist()


def test_block_plan_limits_copies():
    from ragloom.operators.search import plan_blocks

    assert plan_blocks(2000, 700, 8) == (1, 1)
    nq, nc = plan_blocks(20_000_000, 10_000_000, 8000)
    assert nq * nc >= 8000 and 20_000_000 / nq >= 2048 and 10_000_000 / nc >= 2048


def test_probing_every_cell_equals_exact_search(spark, random_sets):
    queries, corpus = random_sets
    cents, counts = train_cells(corpus, "cvec", k=6)
    assert counts.sum() == corpus.count() and (counts > 0).all()
    index = assign_cells(corpus, cents, "cvec").drop("cosine")
    want = _brute(queries, corpus)
    for block in (65536, 7):
        approx = knn_cells(queries, index, cents, ["qid"], ["id"], "qvec", "cvec", "k", n_probe=len(cents), max_block=block)
        assert {(r["qid"], r["rank"], r["id"]) for r in approx.collect()} == want


def test_trained_cells_are_a_fixed_point(spark, random_sets):
    _, corpus = random_sets
    cents, counts = train_cells(corpus, "cvec", k=5)
    units = np.array([np.array(r["cvec"]) / np.linalg.norm(r["cvec"]) for r in corpus.collect()])
    cells = np.argmax(units @ cents.T, axis=1)
    assert np.array_equal(np.bincount(cells, minlength=len(cents)), counts)
    for c in range(len(cents)):
        s = units[cells == c].sum(axis=0)
        assert np.allclose(s / np.linalg.norm(s), cents[c], atol=1e-9)


def test_valid_vectors_drops_bad_rows(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0])],
        "id INT, v ARRAY<FLOAT>",
    )
    assert [r["id"] for r in valid_vectors(df, "v", 2).collect()] == [1]


def test_hit_lookup_resolves_positions_in_rank_order(spark):
    from ragloom.operators.search import hit_lookup

    hits = spark.createDataFrame([(1, 2, 30), (1, 1, 10), (2, 1, 30)], "ask_id BIGINT, rank INT, chunk_ord BIGINT")
    chunks = spark.createDataFrame([(10, "ten"), (30, "thirty"), (40, "unused")], "chunk_ord BIGINT, chunk STRING")
    got = [(r["ask_id"], r["rank"], r["chunk"]) for r in hit_lookup(hits, chunks).collect()]
    assert got == [(1, 1, "ten"), (1, 2, "thirty"), (2, 1, "thirty")]


def test_preview_with_order_repeats(spark):
    from ragloom.operators.corpus import preview

    df = spark.range(100).repartition(7)
    assert [r["id"] for r in preview(df, 5, ["id"]).collect()] == [0, 1, 2, 3, 4]
    assert preview(df, 5).count() == 5


def test_block_pairs_stay_small_for_large_tables():
    from ragloom.operators.search import plan_blocks

    nq, nc = plan_blocks(1_200_000, 400_000, 12)
    assert 1_200_000 / nq <= 32_768 and 400_000 / nc <= 32_768


def test_scoring_takes_little_memory_beside_the_vectors():
    import tracemalloc

    from ragloom.operators.search import _best_rows, _with_units

    draw = np.random.default_rng(5)
    asked, stored = (_with_units(draw.normal(size=(n, 128)).astype(np.float32)) for n in (256, 8192))
    tracemalloc.start()
    try:
        _best_rows(asked, stored, 200, 4096)
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_hits_of_many_questions_are_not_copied_to_sort_them():
    import tracemalloc

    from ragloom.operators.search import _kernel

    rng = np.random.default_rng(3)
    corpus = pd.DataFrame({"tie": np.arange(200), "cvec": list(rng.normal(size=(200, 4)))})
    queries = pd.DataFrame({"qid": np.arange(10_000), "k": 50, "qvec": list(rng.normal(size=(10_000, 4)))})
    tracemalloc.start()
    try:
        found = _kernel(["qid"], "tie", "qvec", "cvec", "k", ["qid", "k", "tie", "cosine"])(queries, corpus)
        assert tracemalloc.get_traced_memory()[1] < 56_000_000
    finally:
        tracemalloc.stop()
    assert len(found) == 500_000 and found.qid.is_monotonic_increasing
