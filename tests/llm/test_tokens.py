"""Token ids against another library's, and exact round trips."""

import base64
import hashlib
import os
import random

import tiktoken

from ragloom.llm import tokens
from tests.llm.rows import by_id, documents, store

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def reference():
    with open(VOCABULARY, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=tokens.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    draw = random.Random(3)
    signs = ["the ", "a", "'ll", "'S", " ", "  ", "\n", "\t", "　", "\u0085", "é", "é", "你好", "🙂", "\0", "12", "½", "==", "_", "<unk>",
             "<|endoftext|>", "▁", "Ā", "﻿", "՘", "\U0003d000", "ß", " the"]
    return ["", " ", "x" * 5000, "\n" * 3000, "word " * 3000] + ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(600)]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, tmp_path):
    texts = dict(enumerate([None, *odd_texts()]))
    root = store(spark, tmp_path / "t", documents=documents(spark, [(i, t, None, None) for i, t in texts.items()]))
    encoding, found = reference(), by_id(tokens.document_tokens(spark, root))
    assert len(found) == len(texts)
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text or "")
        assert found[i] == {"doc_id": i, "n_tokens": len(ids), "decoded_sha256": hashlib.sha256((text or "").encode()).hexdigest(),
                            "ids_sha256": hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in ids)).hexdigest()}, text


def test_long_texts_are_split_in_sections(monkeypatch):
    texts = odd_texts()
    whole = [sum(tokens.split_words(t), []) for t in texts]
    monkeypatch.setattr(tokens, "SECTION", 7)
    assert [sum(tokens.split_words(t), []) for t in texts] == whole
    assert all("".join(words) == t for words, t in zip(whole, texts))


def test_characters_of_newer_unicode_versions(spark):
    """Characters are split alike over all of Unicode."""
    known = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]", mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    own = {c for c in tokens.regex.findall(r"[\p{L}\p{N}]", every) if not tokens.YOUNG.match(c)}
    assert own == set(bytes(known.encode_ordinary(every)).decode())


def test_ids_of_other_vocabularies_decode_to_null(spark):
    tokenizer = tokens.Tokenizer(spark, VOCABULARY)
    rows = spark.createDataFrame([(1, b"\xff\xff\xff\xff"), (2, b"abc"), (3, b""), (4, None)], "id int, ids binary")
    assert {r["id"]: r["text"] for r in rows.select("id", tokenizer.decode(rows["ids"]).alias("text")).collect()} == {1: None, 2: None, 3: b"", 4: None}
