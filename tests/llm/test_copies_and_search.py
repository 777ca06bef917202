"""Near copies and inner products against brute force over all pairs."""

import random

import numpy as np
import xxhash

from ragloom.llm import inner_products, near_copies
from ragloom.llm.components import component_labels
from tests.llm.rows import documents, store


def plain_simhash(text):
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    size = min(4, len(own))
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[k:k + size]), 42) for k in range(len(own) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(pairs, members):
    least = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def check_near_copies(spark, folder, texts):
    root = store(spark, folder, documents=documents(spark, [(i, t, None, None) for i, t in texts.items()]))
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    pairs = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    least = components(pairs, texts)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_copies.document_near_copies(spark, root).collect()}
    assert found == {i: (f"{prints[i]:016x}", least[i]) for i in texts}
    return least


def test_near_copies_match_brute_force(spark, tmp_path):
    draw = random.Random(7)
    texts = {900: None, 5: "", 6: " \n\t", 7: "One", 8: "one", 9: "one two three", 10: "x " * 50_000}
    for group in range(12):
        own = [str(draw.randrange(10_000)) for _ in range(draw.choice([30, 200, 600]))]
        for _ in range(draw.choice([1, 3, 9])):
            copy = list(own)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "edit"
            texts[draw.randrange(1000, 100_000)] = " ".join(copy)
    least = check_near_copies(spark, tmp_path / "t", texts)
    assert least[900] == 5 and least[8] == 7 and len(set(least.values())) < len(texts) - 5


def test_large_shards_are_searched_by_several_trees(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_copies, "TREE_SIZE", 4)
    own = [str(k) for k in range(400)]
    texts = {k: " ".join([*own[:3 * k], "edit", *own[3 * k + 1:]]) for k in range(60)}
    check_near_copies(spark, tmp_path / "t", texts)


def test_tree_finds_all_within_radius():
    draw = random.Random(1)
    values = [draw.getrandbits(12) for _ in range(300)]
    tree = near_copies.BKTree()
    assert tree.within(5, 3) == []
    for k, value in enumerate(values):
        tree.add(value, k)
    for value in values[:50]:
        assert sorted(tree.within(value, 3)) == [k for k, v in enumerate(values) if (v ^ value).bit_count() <= 3]


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    pairs = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60)]
    members = {m for pair in pairs for m in pair}
    found = {r["node"]: r["component"] for r in component_labels(spark.createDataFrame(pairs, "a bigint, b bigint"), "test").collect()}
    assert found == {m: c for m, c in components(pairs, members).items() if m != c}
    assert component_labels(spark.createDataFrame([], "a bigint, b bigint"), "test").count() == 0


def test_near_copies_of_repeated_rows_and_no_rows(spark, tmp_path):
    rows = [(3, "a b c d e", None, None), (3, "a b c d e", None, None), (None, "a b c d e", None, None), (None, "other words here now", None, None)]
    root = store(spark, tmp_path / "t", documents=documents(spark, rows))
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_copies.document_near_copies(spark, root).collect())
    assert found == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_copies.document_near_copies(spark, store(spark, tmp_path / "e", documents=documents(spark, []))).count() == 0


def test_inner_products_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inner_products, "SHARD_ROWS", 40)
    monkeypatch.setattr(inner_products, "BLOCK_ROWS", 5)
    draw = np.random.default_rng(4)
    vectors = {k: draw.integers(-3, 4, 6).astype(np.float32) / 8 for k in range(0, 900, 2)}  # many ties
    odd = [(1, None), (3, []), (5, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (7, [float("nan")] * 6), (9, [float("inf")] * 6), (None, [1.0] * 6), (20, vectors[20].tolist())]
    rows = [(k, v.tolist(), 0) for k, v in vectors.items()] + [(k, v, 0) for k, v in odd]
    root = store(spark, tmp_path / "t", embeddings=spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score int"))
    found = {}
    for r in inner_products.nearest_embeddings(spark, root).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {k: np.floor(64 * v.astype(float)).astype(int) for k, v in vectors.items()}
    expected = {}
    for q in (k for k in whole if k % 20 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:20]
        expected[q] = [(n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert found == expected


def test_inner_products_stay_exact_for_large_numbers():
    for size in (2, 2 ** 20, 2 ** 40):
        a, b = np.array([[size, size + 1]]), np.array([[size + 3, -size], [1, 2], [size, size]])
        exact = [[int(x[0]) * int(y[0]) + int(x[1]) * int(y[1]) for y in b] for x in a]
        assert inner_products.products(a, b).tolist() == [[max(1 - 2 ** 63, min(2 ** 63 - 1, s)) for s in row] for row in exact]
    assert inner_products.best_columns(np.array([[2 ** 62, 5, 2 ** 62, 7]]), 3).tolist() == [[0, 2, 3]]


def test_inner_products_of_few_or_no_vectors(spark):
    make = lambda rows: spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    some = make([(0, [1, 2]), (1, [3, 4])])
    assert [tuple(r) for r in inner_products.top_inner_products(some.filter("id = 0"), some, 20).collect()] == [(0, 1, 1, 11)]
    assert inner_products.top_inner_products(make([]), make([]), 20).count() == 0
