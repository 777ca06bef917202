"""Corpus operators: the answer table from raw rows to chunks.

Answers are identified by ``(answer_id, text)``: exact repeats and re-crawls that
kept the same text count once, while a re-crawl with edited text is another entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.text import (
    CHUNK_SIZE,
    DEFAULT_KEYWORDS,
    MAX_CHARS,
    chunk_count,
    chunk_pieces,
    contains_all,
    text_length,
    truncate,
)
from ragloom.operators.ranking import global_position


def distinct_answers(answers: DataFrame, id_col: str = "answer_id", text_col: str = "text") -> DataFrame:
    """One row per distinct ``(answer_id, text)``; aggregation runs map-side first."""
    return answers.select(id_col, text_col).dropDuplicates([id_col, text_col])


def with_text_length(df: DataFrame, text_col: str = "text", name: str = "answer_len_in_char") -> DataFrame:
    """Add the text's length in code points as INT (null for null text)."""
    return df.withColumn(name, text_length(text_col))


def keyword_filter(df: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, text_col: str = "text") -> DataFrame:
    """Rows whose text contains every keyword, literally and case-sensitively."""
    return df.filter(contains_all(text_col, keywords))


def truncate_text(df: DataFrame, max_chars: int = MAX_CHARS, text_col: str = "text") -> DataFrame:
    """Cut the text to its first ``max_chars`` code points."""
    return df.withColumn(text_col, truncate(text_col, max_chars))


def keyed_sample(df: DataFrame, fraction: float, seed: int, key: str = "answer_id") -> DataFrame:
    """Bernoulli sample deciding per key value, so the outcome is the same on every run.

    A key is kept when a 64-bit hash of ``(key, seed)``, mapped to [0, 1), is below
    ``fraction``; every row of a kept key is kept. Nothing depends on partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    u = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(float(fraction)))


def chunk_text(
    df: DataFrame,
    size: int = CHUNK_SIZE,
    max_chars: int | None = None,
    id_col: str = "answer_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per ``size``-code-point piece: ``id_col, chunk_no, chunk``.

    The text is first cut to ``max_chars`` when given. ``posexplode`` keeps the
    piece's position, and null or empty text yields no row.
    """
    pieces = chunk_pieces(truncate(text_col, max_chars), size)
    return df.select(
        id_col,
        *keep,
        F.posexplode(pieces).alias("chunk_no", "chunk"),
    ).withColumn("chunk_no", F.col("chunk_no").cast("int"))


def _length_order(distinct: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Distinct answers without their texts, and the order longest first, then by answer_id and text.

    Only versions of one answer with equal lengths need their texts to be told apart; all
    others carry a digest of theirs (``text_key``) alone.
    """
    lengths = with_text_length(distinct.filter(F.col("text").isNotNull())).withColumn("text_key", F.sha2("text", 256))
    key = ["answer_id", "answer_len_in_char"]
    tied = lengths.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    rows = lengths.join(tied, key, "left").withColumn("_tied_text", F.when(F.col("_n").isNotNull(), F.col("text")))
    order = [F.col("answer_len_in_char").desc(), F.col("answer_id").asc(), F.col("_tied_text").asc()]
    return rows.select(*key, "text_key", "_tied_text"), order


def answers_by_length(distinct: DataFrame) -> DataFrame:
    """Distinct answers ranked longest first; ties by answer_id, then text, ascending."""
    ranked = global_position(*_length_order(distinct), "len_rank", start=1)
    return ranked.select("answer_id", "answer_len_in_char", "len_rank")


def chunk_ordinal(distinct: DataFrame, size: int = CHUNK_SIZE, max_chars: int | None = MAX_CHARS) -> DataFrame:
    """Number every chunk with one dense 0-based position, longest answers first.

    Answers are ordered by full text length descending, then answer_id and text
    ascending; an answer's chunks follow in chunk_no order. Answers are placed by their
    numbers of chunks, and texts are cut only where they lie.
    """
    rows, order = _length_order(distinct)
    counted = rows.withColumn("_chunks", chunk_count("answer_len_in_char", size, max_chars))
    placed = global_position(counted, order, "_first", size="_chunks").select("answer_id", "text_key", "_first")
    texts = distinct.filter(F.col("text").isNotNull()).withColumn("text_key", F.sha2("text", 256))
    chunks = chunk_text(texts.join(placed, ["answer_id", "text_key"]), size, max_chars, keep=["_first"])
    return chunks.select("answer_id", "chunk_no", "chunk", (F.col("_first") + F.col("chunk_no")).alias("chunk_ord"))


def length_quantiles(distinct: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate length percentiles plus the exact maximum (q = 1.0).

    ``percentile_approx`` keeps a mergeable sketch per partition, so no length list
    is ever gathered; its rank error is at most 1/accuracy of the row count.
    """
    lengths = distinct.filter(F.col("text").isNotNull()).select(text_length("text").alias("len"))
    qs = [float(q) for q in quantiles]
    agg = lengths.agg(
        F.percentile_approx("len", qs, accuracy).alias("est"),
        F.max("len").alias("mx"),
    )
    rows = F.arrays_zip(
        F.array(*[F.lit(q) for q in qs], F.lit(1.0)).alias("q"),
        F.concat(F.col("est"), F.array(F.col("mx"))).alias("length_estimate"),
    )
    return agg.select(F.explode(rows).alias("r")).select(
        F.col("r.q").cast("double").alias("q"),
        F.col("r.length_estimate").cast("int").alias("length_estimate"),
    )


def chunk_counts(distinct: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, size: int = CHUNK_SIZE, max_chars: int = MAX_CHARS) -> DataFrame:
    """Chunk totals from text lengths alone, without materialising any chunk.

    A text of L code points gives ceil(L / size) pieces, or ceil(min(L, max_chars) / size)
    after the cut; one aggregation pass yields all totals.
    """
    kept = distinct.filter(F.col("text").isNotNull()).withColumn("_len", text_length("text"))
    kw = contains_all("text", keywords)
    return kept.agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum(F.when(kw, 1).otherwise(0)).alias("filtered"),
        F.sum(chunk_count("_len", size)).alias("chunks_full"),
        F.sum(chunk_count("_len", size, max_chars)).alias("chunks_cut"),
        F.sum(F.when(kw, chunk_count("_len", size, max_chars)).otherwise(0)).alias("chunks_filtered"),
    )


def distinct_chunk_estimate(distinct: DataFrame, size: int = CHUNK_SIZE, max_chars: int = MAX_CHARS, rsd: float = 0.01) -> DataFrame:
    """Exact chunk count and a HyperLogLog++ estimate of distinct chunk texts.

    Both aggregate map-side; chunk texts are hashed where they are cut and never
    shuffled. With ``rsd=0.01`` the estimate is well within 5% of the exact count.
    """
    chunks = chunk_text(distinct, size, max_chars)
    return chunks.agg(
        F.count(F.lit(1)).cast("long").alias("n_chunks"),
        F.approx_count_distinct("chunk", rsd).cast("long").alias("distinct_estimate"),
    )


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a stage; with ``order_by`` the same rows on every run (a distributed top-n)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(int(n))
