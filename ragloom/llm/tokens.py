"""Byte-level BPE token ids of texts, and texts back from ids.

A rank file in tiktoken's format is turned into a sentencepiece model without any training: each byte string of the
vocabulary becomes a piece of one character per byte, scored by its negative rank, so that sentencepiece joins the same
pairs in the same order. Texts are split into words first and each word is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: The split pattern of the byte-level vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Letters and numbers that Unicode gained after version 16, which the pattern's reference implementation knows as neither.
YOUNG = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]")
#: A single space between other characters always begins a word, so a text may be cut there.
BORDER = regex.compile(r"(?<=\S) (?=\S)")
#: Characters split at once, and words whose ids a worker remembers.
SECTION = 1 << 20
REMEMBERED = 1 << 18

#: Bytes stand in pieces as the characters U+0100 to U+01FF, none of which means anything to sentencepiece.
_SIGNS = {byte: 0x100 + byte for byte in range(256)}
_BYTES = {sign: byte for byte, sign in _SIGNS.items()}


def _signs(data: bytes) -> str:
    return data.decode("latin-1").translate(_SIGNS)


def _message(number: int, content: bytes) -> bytes:
    """A nested protobuf field."""
    head, size = bytes([number << 3 | 2]), len(content)
    while size > 127:
        head += bytes([size & 127 | 128])
        size >>= 7
    return head + bytes([size]) + content


def sentencepiece_model(rank_file: bytes) -> bytes:
    """The sentencepiece BPE model of a vocabulary given as lines of a base64 byte string and its rank.

    Ranks must run from 0 without gaps and every single byte must have one; ids equal ranks.
    """
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    if sorted(ranks) != list(range(len(ranks))) or len({t for t in ranks.values() if len(t) == 1}) < 256:
        raise ValueError("the vocabulary's ranks have gaps, or a single byte has no rank")
    score = lambda value: b"\x15" + struct.pack("<f", value)
    pieces = [_message(1, _message(1, _signs(ranks[rank]).encode()) + score(-rank)) for rank in range(len(ranks))]
    unknown = _message(1, _message(1, b"<unk>") + score(0) + b"\x18\x02")  # type 2: unknown
    trainer = _message(2, b"\x18\x02")  # model type 2: BPE
    normalizer = _message(3, _message(1, b"identity") + b"\x18\x00\x20\x00\x28\x00")  # leave all white space as it is
    return b"".join(pieces) + unknown + trainer + normalizer


class Encoding(dict):
    """Packed ids (little-endian, 32 bits each) by word, found when first asked for; and bytes by id."""

    def __init__(self, model: bytes):
        super().__init__()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self.pieces.id_to_piece(i).translate(_BYTES).encode("latin-1")
                       for i in range(self.pieces.get_piece_size() - 1)]

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.pieces.encode(_signs(word.encode())), "<u4").tobytes()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join([b"".join(map(self.__getitem__, words)) for words in split_words(text)])

    def decode(self, packed: bytes) -> bytes | None:
        """The bytes that packed ids stand for; None where these aren't whole ids of the vocabulary."""
        if len(packed) % 4:
            return None
        ids = np.frombuffer(packed, "<u4")
        if ids.max(initial=0) >= len(self.tokens):
            return None
        return b"".join([b"".join(map(self.tokens.__getitem__, ids[at:at + SECTION].tolist())) for at in range(0, len(ids), SECTION)])


def split_words(text: str) -> Iterator[list[str]]:
    """The words of a text in order, section by section."""
    start = 0
    while start < len(text):
        border = BORDER.search(text, start + SECTION) if len(text) > start + SECTION else None
        end = border.start() if border else len(text)
        section = text[start:end]
        if section.isascii() or not YOUNG.search(section):
            yield WORDS.findall(section)
        else:  # split as if these characters were still unassigned, as U+0378 is
            yield [section[m.start():m.end()] for m in WORDS.finditer(YOUNG.sub("\u0378", section))]
        start = end


@lru_cache(maxsize=2)
def encoding_of(model: bytes) -> Encoding:
    return Encoding(model)


class Tokenizer:
    """Token columns under one vocabulary, whose rank file the driver reads from ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, "rb") as file:
            self.model = spark.sparkContext.broadcast(sentencepiece_model(file.read()))

    def encode(self, text: Column) -> Column:
        """The ids of each whole text as bytes, four for each id, the lowest first; a null text gives no ids.

        No special tokens are recognised or added: their strings are ordinary text.
        """
        model = self.model

        def packed(texts: pa.Array) -> pa.Array:
            encoding = encoding_of(model.value)
            return pa.array([encoding.encode(t.as_py() or "") for t in texts], pa.binary())

        return F.arrow_udf(packed, "binary").asNondeterministic()(text)  # so that Spark doesn't encode once for each use

    def decode(self, ids: Column) -> Column:
        """The bytes behind ids packed by :meth:`encode`; null for null and for anything that isn't ids of this vocabulary."""
        model = self.model

        def joined(rows: pa.Array) -> pa.Array:
            encoding = encoding_of(model.value)
            return pa.array([None if r.as_py() is None else encoding.decode(r.as_py()) for r in rows], pa.binary())

        return F.arrow_udf(joined, "binary").asNondeterministic()(ids)


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every row of ``documents``, with checksums of its ids and of the text decoded from them.

    ``vocabulary`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = Tokenizer(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = read_table(spark, root, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return (ids.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("decoded"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
