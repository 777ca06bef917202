"""Exact search for the vectors with the highest integer inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ragloom.llm.tables import saved
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: Vectors in a shard and queries in a block; a tile of both is one unit of work.
SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
#: Queries whose products with a shard are held at once.
STRIPE = 256
#: Top lists merged at once.
FAN_IN = 8


def stepped(vector: Column, steps: int) -> Column:
    """Each component times ``steps``, rounded down; null for a vector that holds a null or non-finite component."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products of two sets of integer rows, in the fastest number type that can't round them."""
    reach = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
    reach *= queries.shape[1]
    if reach < 2 ** 53:
        kind = np.float32 if reach < 2 ** 24 else np.float64
        return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, 1 - 2 ** 63, 2 ** 63 - 1).astype(np.int64)


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` columns with the highest scores of each row, best first, ties to the earlier column."""
    columns = scores.shape[1]
    if np.abs(scores).max(initial=0) < 2 ** 62 // max(1, columns):
        keys = np.arange(columns) - scores * columns  # smaller is better, and no two are equal
        if k < columns:
            near = np.argpartition(keys, k, axis=1)[:, :k]
            return np.take_along_axis(near, np.take_along_axis(keys, near, axis=1).argsort(axis=1), axis=1)
        return keys.argsort(axis=1)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def _rows(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids in ascending order and the matrix of their vectors, by vector length."""
    table = table.sort_by("id").combine_chunks()
    ids, vectors = table["id"].to_numpy(), table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = {}
    for length in np.unique(lengths):
        own = vectors.filter(pa.array(lengths == length))
        found[int(length)] = ids[lengths == length], own.flatten().to_numpy().reshape(len(own), length)
    return found


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int, job: str = "inner-products") -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``query_id, rank, vec_id, score``.

    Both sides have columns ``id`` (long) and ``vector`` (array of longs). A query isn't compared with the vector of its
    own id; ties go to smaller ids; a query gets fewer rows where there are fewer vectors. Rows without an id or vector
    take no part, and of several vectors under one id the smallest does. Only vectors of the same length are compared.
    Products beyond the range of a long count as its nearest end.

    Queries are dealt into blocks and vectors into shards by a hash of their id, so each tile has a bounded size. A tile
    multiplies two matrices and keeps ``k`` columns per row; the lists of a query are then merged as a tree.
    """
    ship_package(vectors.sparkSession)
    one_each = lambda df: saved(df.filter("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector")), job)
    queries, vectors = one_each(queries), one_each(vectors)
    blocks = 1 + queries.count() // BLOCK_ROWS
    shards = 1 + vectors.count() // SHARD_ROWS
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))
    right = vectors.withColumn("shard", part(shards)).withColumn("block", every(blocks))

    def tile(key: tuple, asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = {"query_id": [], "shard": [], "best": []}
        if asked.num_rows and stored.num_rows:
            found = _rows(stored)
            for length, (query_ids, rows) in _rows(asked).items():
                ids, matrix = found.get(length, (np.zeros(0, np.int64), np.zeros((0, length), np.int64)))
                for at in range(0, len(rows), STRIPE) if len(ids) else ():
                    scores = products(rows[at:at + STRIPE], matrix)
                    best = best_columns(scores, k + 1)  # one more, as the query's own vector may be among them
                    for query_id, top, score in zip(query_ids[at:at + STRIPE].tolist(), ids[best].tolist(),
                                                    np.take_along_axis(scores, best, axis=1).tolist()):
                        out["query_id"].append(query_id)
                        out["shard"].append(key[1].as_py())
                        out["best"].append([{"minus": -s, "vec_id": v} for v, s in zip(top, score) if v != query_id][:k])
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("shard", pa.int32()), ("best", pa.list_(
            pa.struct([("minus", pa.int64()), ("vec_id", pa.int64())])))]))

    lists = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(
        tile, "query_id bigint, shard int, best array<struct<minus: bigint, vec_id: bigint>>")
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = (lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
    return (lists.select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners of every twentieth vector of ``embeddings``, in steps of 1/64 per component."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), stepped(F.col("embedding"), 64).alias("vector"))
    return top_inner_products(vectors.filter("id % 20 = 0"), vectors, k=20)
