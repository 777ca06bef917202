"""Ranked word search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from ragloom.llm import ranked_search
from tests.llm.rows import documents, store

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranks(texts, items, k):
    counts = {i: Counter(WORD.findall((t or "").translate(LOWER))) for i, t in texts}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, n_words = len(counts), sum(c.total() for c in counts.values())
    held = Counter(term for c in counts.values() for term in c)
    found = set()
    for item, text in items.items():
        scores = {}
        for i, c in counts.items():
            mark = 50 + 50 * c.total() * n_docs // n_words
            scores[i] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * mark))
                            for t in set(WORD.findall((text or "").translate(LOWER))) if c[t])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


def drawn_texts(n, seed=5):
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été", "été", "你好", "x-y", "A"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    return [" ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 5, 40, 40, 400]))) for _ in range(n)]


def check(spark, folder, texts, items, k):
    root = store(spark, folder, documents=documents(spark, [(i, t, None, None) for i, t in texts]))
    index = ranked_search.word_index(spark.read.parquet(f"{root}/documents.parquet").repartition(3))
    asked = spark.createDataFrame(list(items.items()) + [(None, "w1"), *list(items.items())[:2]], "item_id bigint, text string")
    rows = [tuple(r) for r in ranked_search.ranked_documents(asked, index, k).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranks(texts, items, k)


def test_ranks_match_scoring_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 7)  # several groups of items
    texts = [(i * 7, t) for i, t in enumerate(drawn_texts(700) + drawn_texts(30))] + [(5, None), (6, ""), (8, "?!"), (9, "w1 " * 60_000)]
    items = {i: t for i, t in enumerate(drawn_texts(25, seed=9))} | {100: None, 101: "-", 102: "nowhere found", 103: "w1"}
    check(spark, tmp_path / "t", texts, items, k=10)
    check(spark, tmp_path / "all", texts[:40], items, k=1000)


def test_bounds_never_lose_a_document():
    """Small blocks, many searches and no Spark: the pruned search returns every one of the best."""
    draw = np.random.default_rng(2)
    for trial in range(60):
        size, lists = 400, []
        marks = np.sort(draw.integers(50, 900, size))
        whole = np.zeros(size, np.int64)
        for _ in range(draw.integers(1, 9)):
            docs = np.flatnonzero(draw.random(size) < draw.choice([0.01, 0.1, 0.9]))
            if len(docs):
                counts, starts, weight = draw.integers(1, 5, len(docs)), range(0, len(docs), 8), int(draw.integers(0, 6000))
                blocks = [ranked_search.packed(np.stack([np.diff(docs[s:s + 8], prepend=docs[s]), counts[s:s + 8]], axis=1).ravel())[0].tobytes() for s in starts]
                lists.append(ranked_search._Postings(weight, docs[::8].tolist(), [counts[s:s + 8].max() for s in starts], blocks, marks))
                whole[docs] += ranked_search._gain(weight, counts, marks[docs])
        docs, scores = ranked_search.best_documents(lists, size, 10)
        least = max(1, np.sort(whole)[-10])
        assert dict(zip(docs.tolist(), scores.tolist())) == {d: whole[d] for d in np.flatnonzero(whole >= least)}, trial


def test_search_rejects_blocks_before_reading_them():
    marks, size = np.arange(50, 50 + 6400), 6400
    every = np.arange(size)
    lists = []
    for weight, docs in ((9000, every[::320]), (50, every)):
        data = [ranked_search.packed(np.stack([np.diff(docs[s:s + 64], prepend=docs[s]), np.ones(len(docs[s:s + 64]), int)], axis=1).ravel())[0].tobytes()
                for s in range(0, len(docs), 64)]
        lists.append(ranked_search._Postings(weight, docs[::64].tolist(), [1] * len(data), data, marks))
    docs, _ = ranked_search.best_documents(lists, size, 5)
    assert docs.tolist() == every[::320][:5].tolist()
    assert 0 < len(lists[1].read) < 20 and lists[1].whole is None


def test_numbers_are_packed_and_unpacked():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2 ** 31, 2 ** 40 + 5, 0])
    assert ranked_search.unpacked(ranked_search.packed(values)[0].tobytes()).tolist() == values.tolist()


def test_empty_tables_and_full_shards(spark, tmp_path):
    no_docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.ranked_documents(items, ranked_search.word_index(no_docs), 5).count() == 0
    index = ranked_search.word_index(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"))
    assert ranked_search.ranked_documents(items.limit(0), index, 5).count() == 0
