"""Jobs whose output is bounded rather than fixed: estimates, samples and JSON actions."""

import json
import math
import os

import duckdb
import pytest

from ragloom.plans import corpus, embedding, index
from tests.oracle import data_dir


def _duck(sql, root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW answers AS SELECT * FROM read_parquet('{os.path.join(root, 'answers.parquet')}')")
    con.execute(f"CREATE VIEW chunk_embeddings AS SELECT * FROM read_parquet('{os.path.join(root, 'chunk_embeddings.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_length_quantiles_within_one_percent_of_rank(spark, sf):
    root = data_dir(sf)
    lengths = sorted(r[0] for r in _duck("SELECT length(text) FROM (SELECT DISTINCT answer_id, text FROM answers WHERE text IS NOT NULL)", root))
    n = len(lengths)
    got = {r["q"]: r["length_estimate"] for r in corpus.answer_length_quantiles(spark, root).collect()}
    assert got[1.0] == lengths[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        positions = [i + 1 for i, v in enumerate(lengths) if v == got[q]]
        assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_chunk_estimate_within_five_percent(spark, sf):
    root = data_dir(sf)
    chunks_sql = """WITH d AS (SELECT DISTINCT answer_id, text FROM answers WHERE text IS NOT NULL AND length(text) > 0),
    c AS (SELECT substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk FROM
          (SELECT text, unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d))
    SELECT count(*), count(DISTINCT chunk) FROM c"""
    n, distinct = _duck(chunks_sql, root)[0]
    row = corpus.distinct_chunk_estimate(spark, root).first()
    assert row["n_chunks"] == n
    assert abs(row["distinct_estimate"] - distinct) <= 0.05 * distinct


def test_exploration_sample_keeps_whole_answers(spark):
    root = data_dir("sf0.01")
    f = 0.1
    rows = embedding.notebook_sample_embedding(spark, root, fraction=f).collect()
    kept = {r["answer_id"] for r in rows}
    pairs = _duck("SELECT answer_id, text FROM (SELECT DISTINCT answer_id, text FROM answers)", root)
    n = len(pairs)
    expected = sum(math.ceil(len(t) / 512) for a, t in pairs if a in kept and t)
    assert len(rows) <= expected
    assert all(len(r["em5"]) == 5 for r in rows)
    by_answer = {}
    for r in rows:
        by_answer.setdefault(r["answer_id"], set()).add(r["chunk_no"])
    assert all(s == set(range(len(s))) for s in by_answer.values())
    assert abs(len(kept) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 5


def test_actions_parse_to_quantised_vectors(spark):
    root = data_dir("sf0.01")
    actions = index.index_documents_json(spark, root).collect()
    want = _duck("""SELECT chunk, list_transform(embedding, lambda x: CAST(trunc(x::DOUBLE * 100000 + 0.5) AS BIGINT) / 100000.0)
                    FROM chunk_embeddings WHERE exec_date = (SELECT max(exec_date) FROM chunk_embeddings)
                      AND model = 'embed-base-128' AND len(embedding) = 128
                      AND list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x)))""", root)
    got = sorted((a["_source"]["chunk"], tuple(a["_source"]["em"])) for a in (json.loads(r["action"]) for r in actions))
    assert got == sorted((c, tuple(e)) for c, e in want)
    assert all(json.loads(r["action"])["_index"] == "answers-em" for r in actions)
