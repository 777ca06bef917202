"""Embedding operators: run a pluggable embedder over Arrow batches of a DataFrame.

The embedder is opened once per task and called on batches of at most its
``batch_size`` texts. A batch answered with a different number of vectors fails
the task, so rows can never be dropped or paired with the wrong vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from ragloom.operators.models import Embedder, HashingEmbedder, checked_vectors
from ragloom.sources.shipping import ship_package


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly over all task slots, or over the session's shuffle partitions if those are more.

    Model calls are the slow step; a small file, or a shuffle whose partitions were
    merged, would otherwise run them in a few tasks. The number is fixed ahead, since
    asking a DataFrame for its partitions runs everything it is built from.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def embed_column(
    df: DataFrame,
    embedder: Embedder,
    text_col: str,
    out_col: str = "embedding",
    kind: str = "text",
    model_col: str | None = None,
) -> DataFrame:
    """Append ``out_col`` (ARRAY<FLOAT>) holding the embedding of ``text_col``.

    Null text gets a null vector. With ``model_col``, the embedder's name is added too.
    """
    ship_package(df.sparkSession)
    fields = list(df.schema.fields)
    if model_col:
        fields.append(StructField(model_col, StringType(), False))
    fields.append(StructField(out_col, ArrayType(FloatType()), True))
    schema = StructType(fields)
    name = embedder.name

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        embedder.open()
        step = max(1, int(embedder.batch_size))
        for pdf in batches:
            for start in range(0, len(pdf), step):
                part = pdf.iloc[start:start + step].copy()
                texts = part[text_col]
                present = texts.notna().to_numpy()
                vectors = [None] * len(part)
                if present.any():
                    got = checked_vectors(embedder, texts[present].tolist(), kind=kind)
                    for i, vec in zip(np.flatnonzero(present), got):
                        vectors[i] = np.asarray(vec, dtype=np.float32)
                if model_col:
                    part[model_col] = name
                part[out_col] = vectors
                yield part

    return df.mapInPandas(run, schema)


def embed_lists(df: DataFrame, embedder: Embedder, texts_col: str, out_col: str = "vectors") -> DataFrame:
    """Append ``out_col`` holding the embeddings of a short list of texts, in its order; a null list gets null."""
    ship_package(df.sparkSession)
    schema = StructType([*df.schema.fields, StructField(out_col, ArrayType(ArrayType(FloatType())), True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        embedder.open()
        step = max(1, int(embedder.batch_size))
        for pdf in batches:
            for start in range(0, len(pdf), step):
                part = pdf.iloc[start:start + step].copy()
                texts = [text for one in part[texts_col] if one is not None for text in one]
                vectors = iter([np.asarray(vector, dtype=np.float32) for k in range(0, len(texts), step)
                                for vector in checked_vectors(embedder, texts[k:k + step])])
                part[out_col] = [None if one is None else [next(vectors) for _ in one] for one in part[texts_col]]
                yield part

    return df.mapInPandas(run, schema)


def embed_chunks(chunks: DataFrame, embedder: Embedder | None = None, with_model: bool = True) -> DataFrame:
    """Embed every chunk: ``answer_id, chunk_no, chunk[, model], embedding``."""
    embedder = embedder or HashingEmbedder(128)
    cols = ["answer_id", "chunk_no", "chunk"]
    return embed_column(
        spread(chunks.select(*cols)), embedder, "chunk", model_col="model" if with_model else None
    )


def embed_distinct_texts(
    chunks: DataFrame, embedder: Embedder | None = None, with_model: bool = True
) -> DataFrame:
    """As :func:`embed_chunks`, calling the embedder once per distinct chunk text.

    Distinct texts are embedded, then joined back on the exact text. A text held by
    a large share of chunks is one hot join key; adaptive execution splits that
    skewed partition of the chunk side and repeats the single matching vector row.
    """
    embedder = embedder or HashingEmbedder(128)
    texts = chunks.select("chunk").distinct()
    vectors = embed_column(spread(texts), embedder, "chunk", model_col="model" if with_model else None)
    cols = ["answer_id", "chunk_no", "chunk"] + (["model"] if with_model else []) + ["embedding"]
    return chunks.select("answer_id", "chunk_no", "chunk").join(vectors, "chunk").select(*cols)


def embed_questions(
    asks: DataFrame, embedder: Embedder | None = None, id_col: str = "ask_id", text_col: str = "question"
) -> DataFrame:
    """Embed each non-null question whole through the query entry point."""
    embedder = embedder or HashingEmbedder(128)
    questions = asks.filter(F.col(text_col).isNotNull()).select(id_col, text_col)
    out = embed_column(spread(questions), embedder, text_col, kind="query", model_col="model")
    return out.select(id_col, "model", "embedding")
