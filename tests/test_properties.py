"""Property tests: chunking laws over generated texts, and quantisation against NumPy."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ragloom.functions.vectors import quantize
from ragloom.operators.corpus import chunk_text

ALPHABET = st.sampled_from(list("ab \u00e9\n\r\t{}\"';") + ["\u3000", "\u200b", "\U0001F600", "e", "\u0301"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=1400)), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None)
@given(TEXTS, st.sampled_from([None, 700]), st.sampled_from([1, 7, 512]))
def test_chunks_concatenate_to_the_cut_text(spark, texts, max_chars, size):
    df = spark.createDataFrame(list(enumerate(texts)), "answer_id BIGINT, text STRING")
    rows = chunk_text(df, size=size, max_chars=max_chars).collect()
    for i, t in enumerate(texts):
        pieces = [r["chunk"] for r in sorted((r for r in rows if r["answer_id"] == i), key=lambda r: r["chunk_no"])]
        want = "" if t is None else (t if max_chars is None else t[:max_chars])
        assert "".join(pieces) == want
        assert all(len(p) == size for p in pieces[:-1])
        assert all(0 < len(p) <= size for p in pieces)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, width=32), min_size=1, max_size=40))
def test_trunc_quantisation_matches_numpy(spark, xs):
    df = spark.createDataFrame([(xs,)], "v ARRAY<FLOAT>")
    got = df.select(quantize("v").alias("q")).first()["q"]
    want = (np.array(xs, dtype=np.float32).astype(np.float64) * 100000 + 0.5).astype(np.int64) / 100000
    assert got == [float(x) + 0.0 for x in want]
