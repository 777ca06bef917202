"""Chunking, keyword, cut, sampling and ranking operators on small built rows."""

from pyspark.sql import functions as F

from ragloom.operators import corpus as ops
from ragloom.operators.ranking import global_position


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "answer_id BIGINT, text STRING")


def test_chunk_counts_by_length(spark):
    lengths = [0, 1, 511, 512, 513, 1024, 5120, 5121, 6000]
    docs = _docs(spark, ["x" * n for n in lengths] + [None])
    full = {r[0]: r[1] for r in ops.chunk_text(docs).groupBy("answer_id").count().collect()}
    cut = {r[0]: r[1] for r in ops.chunk_text(docs, max_chars=5120).groupBy("answer_id").count().collect()}
    assert [full.get(i, 0) for i in range(len(lengths) + 1)] == [0, 1, 1, 1, 2, 2, 10, 11, 12, 0]
    assert [cut.get(i, 0) for i in range(len(lengths) + 1)] == [0, 1, 1, 1, 2, 2, 10, 10, 10, 0]


def test_chunks_keep_code_points_and_line_breaks(spark):
    docs = _docs(spark, ["a\U0001F600\nbc"])
    got = [r["chunk"] for r in ops.chunk_text(docs, size=2).orderBy("chunk_no").collect()]
    assert got == ["a\U0001F600", "\nb", "c"]


def test_chunks_join_back_to_the_cut_text(spark):
    texts = ["café é " * 300, "  spaced \r\n text  ", "　", "{question} {context}" * 100]
    docs = _docs(spark, texts)
    rows = ops.chunk_text(docs, max_chars=5120).collect()
    for i, t in enumerate(texts):
        pieces = sorted((r["chunk_no"], r["chunk"]) for r in rows if r["answer_id"] == i)
        assert "".join(p for _, p in pieces) == t[:5120]
        assert all(len(p) == 512 for _, p in pieces[:-1])


def test_keyword_filter_is_literal_and_case_sensitive(spark):
    texts = ["hardware for a game", "endgames need hardwares", "Game hardware", "game only", "", None,
             "x" * 5120 + "game hardware"]
    kept = {r["answer_id"] for r in ops.keyword_filter(_docs(spark, texts)).collect()}
    assert kept == {0, 1, 6}


def test_truncate_keeps_prefix_and_null(spark):
    docs = _docs(spark, ["é" * 3000, None, "short"])
    got = {r["answer_id"]: r["text"] for r in ops.truncate_text(docs, 5).collect()}
    assert got == {0: ("é" * 3)[:5], 1: None, 2: "short"}


def test_keyed_sample_repeats_across_partitionings(spark):
    df = spark.range(5000).withColumnRenamed("id", "answer_id")
    a = {r[0] for r in ops.keyed_sample(df.repartition(7), 0.3, 11).collect()}
    b = {r[0] for r in ops.keyed_sample(df.coalesce(1), 0.3, 11).collect()}
    assert a == b
    n, f = 5000, 0.3
    assert abs(len(a) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = global_position(df, [F.col("v").desc()], "pos", start=1, partitions=6).collect()
    got = sorted((r["pos"], r["v"]) for r in ranked)
    assert [p for p, _ in got] == list(range(1, 1001))
    assert [v for _, v in got] == sorted((r["v"] for r in ranked), reverse=True)


def test_answers_by_length_breaks_ties_by_id_then_text(spark):
    df = spark.createDataFrame([(2, "bb"), (1, "bb"), (1, "aa"), (3, "c"), (3, None)], "answer_id BIGINT, text STRING")
    got = [(r["len_rank"], r["answer_id"], r["answer_len_in_char"]) for r in ops.answers_by_length(df).orderBy("len_rank").collect()]
    assert got == [(1, 1, 2), (2, 1, 2), (3, 2, 2), (4, 3, 1)]
