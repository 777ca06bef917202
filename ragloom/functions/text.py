"""Text column helpers. Lengths and cuts count Unicode code points, as Spark does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chunking parameters of the embedding job: 512-character pieces of the first 5,120 characters.
CHUNK_SIZE = 512
MAX_CHARS = 5120

# Keywords the daily embedding job selects answers by.
DEFAULT_KEYWORDS = ("game", "hardware")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(text: str | Column) -> Column:
    """Number of code points, as INT; null stays null."""
    return F.length(col_of(text)).cast("int")


def contains_all(text: str | Column, keywords: Sequence[str]) -> Column:
    """True when the text holds every keyword as a literal, case-sensitive substring.

    Null or empty text is never kept. ``contains`` is pushed to the Parquet scan.
    """
    t = col_of(text)
    cond = t.isNotNull() & (F.length(t) > 0)
    for word in keywords:
        cond = cond & t.contains(F.lit(word))
    return cond


def truncate(text: str | Column, max_chars: int | None = MAX_CHARS) -> Column:
    """First ``max_chars`` code points; shorter and null texts are unchanged."""
    t = col_of(text)
    if max_chars is None:
        return t
    return F.substring(t, 1, int(max_chars))


def chunk_pieces(text: str | Column, size: int = CHUNK_SIZE) -> Column:
    """Array of consecutive ``size``-code-point pieces, the last possibly shorter.

    No trimming or normalisation; null and empty text give an empty array. The
    ``(?s)`` flag lets a piece hold line breaks, and Java's ``.`` takes a whole code
    point, so characters above U+FFFF are never split.
    """
    t = col_of(text)
    pieces = F.regexp_extract_all(t, F.lit(f"(?s).{{1,{int(size)}}}"), 0)
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(pieces)


def chunk_count(length: str | Column, size: int = CHUNK_SIZE, max_chars: int | None = None) -> Column:
    """Number of pieces a text of the given code-point length yields, without cutting it."""
    n = col_of(length).cast("long")
    if max_chars is not None:
        n = F.least(n, F.lit(int(max_chars)).cast("long"))
    return F.coalesce(F.ceil(n / F.lit(size)).cast("long"), F.lit(0).cast("long"))


def is_stop_word(question: str | Column, stop: str = "bye") -> Column:
    """True when the question, lower-cased and not trimmed, equals the stop word."""
    q = col_of(question)
    return q.isNotNull() & (F.lower(q) == F.lit(stop))
