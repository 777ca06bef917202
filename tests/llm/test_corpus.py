"""Languages, mixing and the whole pipeline."""

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ragloom.llm import language, mixing
from tests.llm.rows import by_id, documents, store

SYLLABLES = {"aa": "ka lo mi ren ta", "bb": "sch ver ung eit zu", "cc": "γα δε ση το μα"}


def sentences(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_documents(spark, tmp_path):
    draw = random.Random(6)
    rows = []
    for k in range(400):
        lang = draw.choice("aa aa aa bb".split()) if k % 40 else "cc"
        rows.append((k, sentences(draw, lang, draw.randint(8, 60)), lang, None))
    rows += [(1000, None, "aa", None), (1001, "", "aa", None), (1002, "12 .. 3", "bb", None), (1003, rows[1][1], None, None), (None, rows[0][1], None, None)]
    held = lambda k: k is not None and zlib.crc32(str(k).encode()) % 4 == 2
    # Held-out labels are wrong on purpose: nothing may be learned from them.
    rows = [(k, text, "wrong" if held(k) else lang, source) for k, text, lang, source in rows]
    found = by_id(language.document_languages(spark, store(spark, tmp_path / "t", documents=documents(spark, rows))))
    draw = random.Random(6)
    right = 0
    for k in range(400):
        lang = draw.choice("aa aa aa bb".split()) if k % 40 else "cc"
        sentences(draw, lang, draw.randint(8, 60))
        assert found[k]["held_out"] == held(k) and 0 <= found[k]["score"] <= 1
        right += found[k]["lang_pred"] == lang
    assert right >= 396
    assert {found[k]["lang_pred"] for k in (1000, 1001, 1002)} == {"und"}


def test_grams_of_long_texts_do_not_depend_on_pieces(monkeypatch):
    text = sentences(random.Random(1), "cc", 400)
    whole = language.gram_counts(text)
    assert whole.sum() == 3 * len(text) - 3
    monkeypatch.setattr(language, "PIECE", 7)
    assert (language.gram_counts(text) == whole).all()
    assert language.gram_counts("").sum() == 0 and language.gram_counts("ab").sum() == 3


def test_without_labels_every_language_is_unknown(spark):
    rows = documents(spark, [(1, "some words", None, None)])
    found = rows.select(language.language_of(spark, language.train(rows), F.col("text")).alias("x")).first()["x"]
    assert tuple(found) == ("und", 0.0)


def test_every_source_stays_within_a_block_of_its_share(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 3)
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 50)
    sizes, weights = {"a": 600, "b": 120, "c": 90, "": 40}, {"a": 7, "b": 4, "c": 2, "": 1}
    rows = [(k * 7, f"t{k}", None, s or None) for s, n in sizes.items() for k in range(n)]
    given = spark.createDataFrame([(s or None, w) for s, w in weights.items() if s], "source string, weight int")
    out = [r.asDict() for r in mixing.mixed(documents(spark, rows), given).collect()]
    assert len(out) == len(rows) and sorted(r["text"] for r in out) == sorted(r[1] for r in rows)
    turns = {}
    for r in out:
        turns.setdefault(r["mix_turn"], set()).add(r["source"] or "")
        assert r["found"] == "kept" and 0 <= r["mix_place"] < 3
    assert all(len(s) == 1 for s in turns.values())
    first_end = min(max(t for t, s in turns.items() if s == {name}) for name in sizes)
    done, total = dict.fromkeys(sizes, 0), sum(weights.values())
    for turn in range(first_end + 1):
        done[next(iter(turns[turn]))] += 1
        assert all(abs(done[s] - (turn + 1) * w / total) < 1 for s, w in weights.items())


def test_mixing_repeated_and_no_documents(spark):
    same = documents(spark, [(1, "x", None, "a")] * 5 + [(None, None, None, None)])
    assert mixing.mixed(same).count() == 6 and mixing.mixed(documents(spark, [])).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    draw = random.Random(9)
    make = lambda lang="aa": sentences(draw, lang, 120)
    clean = {k: make("aa" if k % 3 else "bb") for k in range(60)}
    item = sentences(draw, "aa", 30)
    # The address is made up for this test.
    rows = [(k, t, "aa" if k % 3 else "bb", f"s{k % 4}") for k, t in clean.items()]
    rows += [(100, clean[1], "aa", "s0"), (100, clean[1], "aa", "s0"), (101, clean[2] + " end", "aa", None), (102, None, "aa", "s1"), (103, "123", None, None),
             (104, f"{make()} {item} {make()}", "aa", "s1"), (105, make() + " ann@mail.example.com " + make(), "aa", "s2"), (None, make(), None, None)]
    root = store(spark, tmp_path / "t", documents=documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars"),
                 benchmark=spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    out = corpus_pipeline.run(spark, root).collect()
    found = {r["doc_id"]: r for r in out}
    assert len(out) == len(found) and set(clean) | {105, None} <= set(found) <= set(clean) | {101, 105, None}
    assert all(found[k]["text"] == t and found[k]["n_chars"] == len(t) for k, t in clean.items())
    assert "<EMAIL>" in found[105]["text"] and found[105]["n_chars"] == len(found[105]["text"])


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    draw = random.Random(3)
    a, b = (sentences(draw, "aa", 300) for _ in range(2))
    rows = [(3, a + " end", None, None), (5, a, None, None), (5, b, None, None), (5, b, None, None), (7, b, None, None)]
    out = corpus_pipeline.one_of_near_copies(spark, documents(spark, rows), "")
    assert sorted((r["doc_id"], r["text"]) for r in out.collect()) == [(3, a + " end"), (5, b)]


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    names = ["found_language", "text_digest", "masked_text", "total", "turns"]
    docs = documents(spark, [(k, sentences(random.Random(k), "aa", 90), "aa", f"s{k % 2}") for k in range(9)])
    docs = docs.select("*", *[F.col("doc_id").alias(name) for name in names])
    root = store(spark, tmp_path / "t", benchmark=spark.createDataFrame([], "item_id bigint, text string"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        rows = docs.collect()
        assert len(rows) == 9 and all(r[name] == r["doc_id"] for r in rows for name in names)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_stages_without_usable_documents(spark, tmp_path, rows):
    root = store(spark, tmp_path / "t", documents=documents(spark, rows), benchmark=spark.createDataFrame([], "item_id bigint, text string"))
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, root)
        assert out.columns[:len(docs.columns)] == docs.columns
        assert out.count() == (0 if k == 0 else len(rows))
