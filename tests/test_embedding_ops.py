"""Embedding operators with counting and misbehaving backends."""

import hashlib
import re

import numpy as np
import pytest

from ragloom.operators.embed import embed_chunks, embed_column, embed_distinct_texts
from ragloom.operators.models import Embedder, HashingEmbedder


def _expected(text, dim=128):
    v = np.zeros(dim, dtype=np.float32)
    for tok in re.findall("[a-z0-9]+", text.lower()):
        d = hashlib.md5(tok.encode()).hexdigest()
        v[int(d[:8], 16) % dim] += -1 if d[8] >= "8" else 1
    return v


def test_hashing_embedder_matches_its_definition():
    texts = ["Game HARDWARE game!", "", "日本語 only", "x9 x9 Z"]
    got = HashingEmbedder(128).embed(texts)
    for t, v in zip(texts, got):
        assert np.array_equal(v, _expected(t))


class ShortEmbedder(Embedder):
    name, dim, batch_size = "short", 4, 10

    def embed(self, texts, kind="text"):
        return [np.zeros(4)] * (len(texts) - 1)


def test_a_backend_returning_too_few_vectors_fails_the_job(spark):
    df = spark.createDataFrame([(i, 0, f"t{i}") for i in range(5)], "answer_id BIGINT, chunk_no INT, chunk STRING")
    with pytest.raises(Exception, match=r"returned \d+ vectors for \d+ texts"):
        embed_column(df, ShortEmbedder(), "chunk").collect()


class CountingEmbedder(HashingEmbedder):
    def __init__(self, acc):
        super().__init__(128, name="hash-128")
        self.acc = acc

    def embed(self, texts, kind="text"):
        self.acc.add(len(texts))
        return super().embed(texts, kind)


def test_distinct_texts_are_embedded_once(spark):
    # Made-up chunks: a canned reply repeated under many answers.
    rows = [(i, 0, "Thanks!") for i in range(50)] + [(100 + i, 1, f"text {i}") for i in range(10)]
    chunks = spark.createDataFrame(rows, "answer_id BIGINT, chunk_no INT, chunk STRING")
    acc = spark.sparkContext.accumulator(0)
    out = embed_distinct_texts(chunks, CountingEmbedder(acc)).collect()
    assert acc.value == 11
    plain = {(r["answer_id"], r["chunk_no"]): list(r["embedding"]) for r in embed_chunks(chunks).collect()}
    assert {(r["answer_id"], r["chunk_no"]): list(r["embedding"]) for r in out} == plain


def test_null_text_gets_a_null_vector(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "id INT, t STRING")
    got = {r["id"]: r["embedding"] for r in embed_column(df, HashingEmbedder(8), "t").collect()}
    assert got[1] is None and len(got[2]) == 8
