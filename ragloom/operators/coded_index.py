"""Approximate search over compressed vectors in a tree of cells.

The index splits every cell that holds too many vectors into smaller ones, all cells of a level at once, each in a task of
its own and on a bounded sample of its vectors. Every vector is also kept as a short code: it is cut into pieces, and each
piece is replaced by the number of the nearest of 256 learned words (product quantisation; Jegou, Douze and Schmid, 2011).

A question is compared with the codes in its nearest cells, through a table of its products with all words, and only the
best candidates are compared exactly. Neither building nor searching sends anything to the driver, or to all tasks, that
grows with the number of vectors.

Cells also make exact searches cheaper. A cell's vectors lie within some angle of its centre, so none of them is nearer to a
question than the centre's angle less that one. Cells that can't hold a better hit than those already found are skipped.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, IntegerType, LongType, StructField, StructType

from ragloom.operators.search import LISTED_CELLS, group_blocks, knn_join
from ragloom.sources.shipping import ship_package
from ragloom.sources.storage import exists
from ragloom.sources.tables import checkpointed

#: Cells that one cell is split into at most, and vectors that a cell's split or the words are learned from (on average).
FANOUT = 64
SAMPLE = 16_384
#: Vectors in a cell that isn't split any more.
CELL_ROWS = 1_000
#: Bytes of a code, and words that a byte can name.
CODE_BYTES = 32
WORDS = 256
#: Cells up to which their centres are sent to every task; questions meet more cells in a distributed search.
SHARED_CELLS = 4_096
#: Questions on which the number of cells to search is measured, and cells that are considered for one.
MEASURED = 256
MOST_PROBES = 1_024
#: Room for rounding when angles are compared.
ROUNDING = 1e-5


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to unit length."""
    rows = matrix(vectors).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_row(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The row nearest to each point, ties to the first."""
    lengths = (rows ** 2).sum(axis=1) / 2
    return np.concatenate([np.argmax(points[at:at + 4096] @ rows.T - lengths, axis=1) for at in range(0, len(points), 4096)])


def centres(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` cluster centres of ``points`` (Lloyd's method, begun at evenly spaced distinct points)."""
    distinct = np.unique(points, axis=0)
    found = distinct[np.linspace(0, len(distinct) - 1, min(k, len(distinct))).astype(int)]
    for _ in range(rounds if len(found) < len(distinct) else 0):
        nearest = nearest_row(points, found)
        counts = np.bincount(nearest, minlength=len(found))[:, None]
        sums = np.zeros(found.shape)
        np.add.at(sums, nearest, points)
        found = np.where(counts > 0, sums / np.maximum(counts, 1), found).astype(np.float32)
    return found


def codes_of(units: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """For each vector the number of the nearest word of each piece, one byte each."""
    pieces = np.array_split(units, len(words), axis=1)
    return np.stack([nearest_row(piece, own) for piece, own in zip(pieces, words)], axis=1).astype(np.uint8)


def coded_products(units: np.ndarray, codes: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """About the cosine of each question with each coded vector: the sum of its pieces' products with the vector's words."""
    total = np.zeros((len(units), len(codes)), np.float32)
    for piece, own, code in zip(np.array_split(units, len(words), axis=1), words, codes.T):
        total += (piece @ own.T)[:, code]
    return total


def _sampled(rows: DataFrame, count) -> DataFrame:
    """About ``SAMPLE`` rows where there are ``count``, chosen by a hash of the row number."""
    return rows.filter(F.pmod(F.xxhash64("row"), F.lit(1_000_003)) < F.lit(1_000_003.0 * SAMPLE) / count)


def _learn_words(table: pa.Table) -> pa.Table:
    pieces = np.array_split(unit_rows(table["vector"]), CODE_BYTES, axis=1)
    pieces = [piece for piece in pieces if piece.shape[1]]
    return pa.table({"piece": pa.array(range(len(pieces)), pa.int32()),
                     "words": pa.array([centres(piece, WORDS).tolist() for piece in pieces], pa.list_(pa.list_(pa.float32())))})


def _split_cell(table: pa.Table) -> pa.Table:
    parent, found = table["cell"][0].as_py(), centres(unit_rows(table["vector"]), FANOUT)
    found = found if len(found) > 1 else found[:0]  # equal vectors can't be told apart
    return pa.table({"parent": pa.array([parent] * len(found), pa.int64()),
                     "cell": pa.array([parent * FANOUT + 1 + child for child in range(len(found))], pa.int64()),
                     "centre": pa.array(found.tolist(), pa.list_(pa.float32()))})


def _into_children(rows: pa.Table, split: pa.Table) -> pa.Table:
    if not rows.num_rows or not split.num_rows:
        return rows.drop_columns("part").slice(0, 0) if not rows.num_rows else rows.drop_columns("part")
    units, centre = unit_rows(rows["vector"]), unit_rows(split["centre"])
    child = np.argmax(units @ centre.T, axis=1)
    units, centre = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (units.astype(np.float64), centre.astype(np.float64)))
    angle = np.arccos(np.clip((units * centre[child]).sum(axis=1), -1, 1))
    rows = rows.drop_columns("part")
    for name, values in (("cell", split["cell"].take(pa.array(child))), ("angle", pa.array(angle))):
        rows = rows.set_column(rows.column_names.index(name), name, values)
    return rows


def _open_cells(asks: pa.Table, cells: pa.Table) -> pa.Table:
    """The cells that may hold a vector at least as near to a question as ``least``, its k-th best cosine so far."""
    if not asks.num_rows or not cells.num_rows:
        return pa.table({"ask": pa.array([], pa.int64()), "cell": pa.array([], pa.int64())})
    units, centre = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (unit_rows(t[n]).astype(np.float64) for t, n in ((asks, "qvec"), (cells, "centre"))))
    found = []
    for at in range(0, len(units), 1024):
        nearest = np.arccos(np.clip(units[at:at + 1024] @ centre.T, -1, 1)) - cells["reach"].to_numpy()
        found.append(np.argwhere(np.cos(np.maximum(nearest - ROUNDING, 0)) >= asks["least"].to_numpy()[at:at + 1024, None]) + [at, 0])
    ask, cell = np.concatenate(found).T
    return pa.table({"ask": asks["ask"].take(pa.array(ask)), "cell": cells["cell"].take(pa.array(cell))})


def _cosines(asked: np.ndarray, stored: np.ndarray, ask: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The exact cosine of each pair of a question and a stored vector, given by their positions."""
    out = np.empty(len(ask))
    for at in range(0, len(ask), 8192):
        a, b = asked[ask[at:at + 8192]].astype(np.float64), stored[row[at:at + 8192]].astype(np.float64)
        out[at:at + 8192] = (a * b).sum(axis=1) / np.sqrt((a ** 2).sum(axis=1) * (b ** 2).sum(axis=1))
    return out


def top_branch(cell: int) -> int:
    """The cell of the first level that a cell lies in; it names the folder of the cell's entries."""
    while cell > FANOUT:
        cell = (cell - 1) // FANOUT
    return cell


class CodedIndex:
    """Vectors with their ids, cells and codes below ``uri``; built once, then only read."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark, self.uri = spark, uri.rstrip("/")
        ship_package(spark)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.uri}/{name}")

    def _write(self, df: DataFrame, name: str, *partitions: str) -> DataFrame:
        df.write.option("compression", "zstd").partitionBy(*partitions).parquet(f"{self.uri}/{name}")
        return self.read(name)

    @property
    def complete(self) -> bool:
        """Whether :meth:`build` has finished here before."""
        return exists(self.spark, f"{self.uri}/probes/_SUCCESS")

    def build(self, rows: DataFrame, ids: Sequence[str], vector: str, questions: DataFrame | None = None, recall: float = 0.95,
              cell_rows: int = CELL_ROWS) -> None:
        """Index ``rows``, whose vectors must be of one length, finite and not zero.

        ``questions`` (with a vector ``qvec``) are like those that will be asked: on up to ``MEASURED`` of them it is measured
        how many cells a search must look into to meet the share ``recall`` of their exact hits. Without them it is one cell.
        """
        numbered = rows.select(*ids, F.col(vector).alias("vector")).withColumn("row", F.monotonically_increasing_id())
        known = self._write(numbered.withColumn("cell", F.lit(0).cast("bigint")).withColumn("angle", F.pi()), "level=0")
        count, level = known.count(), 0
        self._write(_sampled(known, max(1, count)).groupBy("cell").applyInArrow(_learn_words, "piece int, words array<array<float>>"), "words")
        splits = []
        while count > cell_rows:
            sizes = known.groupBy("cell").agg(F.count("*").alias("n")).filter(F.col("n") > cell_rows)
            split = self._write(_sampled(known.join(sizes, "cell"), F.col("n")).select("cell", "vector").groupBy("cell")
                                .applyInArrow(_split_cell, "parent bigint, cell bigint, centre array<float>"), f"split={level}")
            if split.isEmpty():
                break
            splits.append(split)
            level += 1
            known = self._write(self._moved(known, sizes, split), f"level={level}")
        words = self.spark.sparkContext.broadcast(self._words())

        def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    codes = codes_of(unit_rows(batch["vector"]), words.value)
                    branches = pa.array([top_branch(cell) for cell in batch["cell"].to_pylist()], pa.int32())
                    yield batch.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary())).append_column("branch", branches)

        schema = StructType([*known.schema.fields, StructField("code", BinaryType()), StructField("branch", IntegerType())])
        entries = known.mapInArrow(coded, schema)
        probes = 1
        if not splits:
            self._write(entries, "entries")
        else:
            self._write(entries.repartitionByRange("cell").sortWithinPartitions("branch", "cell"), "entries", "branch")
            made = functools.reduce(DataFrame.unionByName, splits)
            parents = made.select(F.col("parent").alias("cell")).distinct()
            reach = self.read("entries").groupBy("cell").agg(F.max("angle").alias("reach"))
            self._write(made.select("cell", "centre").join(parents, "cell", "left_anti").join(reach, "cell"), "cells")
            probes = self._measured(questions, recall) if questions is not None else 1
        self._write(self.spark.range(1, numPartitions=1).select(F.lit(probes).alias("probes")), "probes")

    def _words(self) -> list[np.ndarray]:
        """The words of each piece: as many numbers as 256 vectors have, whatever the size of the index."""
        return [np.array(row["words"], np.float32) for row in self.read("words").orderBy("piece").collect()]

    def _moved(self, known: DataFrame, sizes: DataFrame, split: DataFrame) -> DataFrame:
        """Rows of split cells in the nearest new cell, the others as they are. Large cells are moved by several tasks."""
        parts = split.select(F.col("parent").alias("cell")).distinct().join(sizes, "cell").select("cell", F.ceil(F.col("n") / (1 << 16)).cast("int").alias("parts"))
        moving = known.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int")).drop("parts")
        centre = (split.join(parts.withColumnRenamed("cell", "parent"), "parent")
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
        moved = (moving.select(*known.columns, "part").groupBy("cell", "part").cogroup(centre.groupBy("parent", "part"))
                 .applyInArrow(_into_children, known.schema))
        return known.join(parts, "cell", "left_anti").select(known.columns).unionByName(moved)

    def nearest(self, questions: DataFrame, probes: int) -> DataFrame:
        """Each question once for each of its ``probes`` nearest cells: ``cell`` and ``place`` (from 1) added.

        ``questions`` have a unique ``ask`` and a vector ``qvec``.
        """
        if not exists(self.spark, f"{self.uri}/cells"):
            return questions.withColumn("cell", F.lit(0).cast("bigint")).withColumn("place", F.lit(1))
        cells = self.read("cells")
        if cells.count() > SHARED_CELLS:
            near = knn_join(questions.select("ask", "qvec", F.lit(probes).alias("wanted")), cells, ["ask"], ["cell"], "qvec", "centre", "wanted")
            return questions.join(near.select("ask", "cell", F.col("rank").alias("place")), "ask")
        rows = cells.orderBy("cell").collect()
        shared = self.spark.sparkContext.broadcast((np.array([r["cell"] for r in rows]), np.array([r["centre"] for r in rows], np.float32)))

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers, centre = shared.value
            centre = centre / np.linalg.norm(centre, axis=1, keepdims=True)
            for batch in batches:
                for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                    best = np.argsort(-(unit_rows(part["qvec"]) @ centre.T), axis=1, kind="stable")[:, :probes]
                    repeated = part.take(pa.array(np.repeat(np.arange(part.num_rows), best.shape[1])))
                    yield (repeated.append_column("cell", pa.array(numbers[best.ravel()]))
                           .append_column("place", pa.array(np.tile(np.arange(1, best.shape[1] + 1), part.num_rows), pa.int32())))

        return questions.mapInArrow(near, StructType([*questions.schema.fields, StructField("cell", LongType()), StructField("place", IntegerType())]))

    def _measured(self, questions: DataFrame, recall: float) -> int:
        """The number of nearest cells that hold a share of ``recall`` of the exact hits of some questions."""
        some = checkpointed(questions.select("qvec").orderBy(F.xxhash64("qvec")).limit(MEASURED).withColumn("ask", F.monotonically_increasing_id())
                            .withColumn("wanted", F.lit(10)))
        exact = knn_join(some, self.read("entries"), ["ask"], ["row", "cell"], "qvec", "vector", "wanted")
        places = self.nearest(some, MOST_PROBES).select("ask", "cell", "place")
        place = F.coalesce("place", F.lit(MOST_PROBES))
        share = exact.join(places, ["ask", "cell"], "left").select(place.alias("place"))
        return share.agg(F.expr(f"percentile_disc({float(recall)}) WITHIN GROUP (ORDER BY place)").cast("int")).first()[0] or 1

    def entries_of(self, asked: DataFrame) -> DataFrame:
        """The entries in the cells that ``asked`` names; where these are few, only their parts of the files are read."""
        entries = self.read("entries")
        if not exists(self.spark, f"{self.uri}/cells"):
            return entries
        named = [row["cell"] for row in asked.select("cell").distinct().limit(LISTED_CELLS + 1).collect()]
        if len(named) > LISTED_CELLS:
            return entries
        return entries.filter(F.col("cell").isin(named) & F.col("branch").isin(sorted({top_branch(cell) for cell in named})))

    def search(self, questions: DataFrame, qid: str, ids: Sequence[str], k: str = "k", candidates: str | None = None, probes: int | None = None) -> DataFrame:
        """The best ``k`` entries of each question among its nearest cells: ``qid, rank, ids..., cosine``.

        Codes choose as many ``candidates`` (a column, by default twice ``k``) as are then compared exactly. Ties go to the higher
        ids, nulls last. A question may have several vectors, each of which is searched by itself.

        Vectors meet only in the cells. What a cell finds travels on as numbers, exact cosines among them, and ids join the best.
        """
        asked = questions.filter(F.col(k) > 0).select(qid, F.col(k).alias("k"), F.coalesce(candidates or 2 * F.col(k), F.lit(0)).cast("int").alias("wanted"), "qvec")
        asked = checkpointed(asked.withColumn("ask", F.monotonically_increasing_id()))
        near = self.nearest(asked.select("ask", "wanted", "qvec"), probes or self.read("probes").first()["probes"]).drop("place")
        entries = self.entries_of(near)
        codes = entries.select("cell", "row", F.col(ids[0]).cast("bigint").alias("tie"), "code", "vector")
        words = self.spark.sparkContext.broadcast(self._words())

        def scan(asks: pa.Table, stored: pa.Table) -> pa.Table:
            found = {"ask": [], "row": [], "tie": [], "about": [], "cosine": []}
            if asks.num_rows and stored.num_rows:
                stored = stored.sort_by([("tie", "descending")])
                codes = np.frombuffer(b"".join(stored["code"].to_pylist()), np.uint8).reshape(stored.num_rows, -1)
                units, wanted = unit_rows(asks["qvec"]), asks["wanted"].to_numpy()
                asked_vectors, vectors = matrix(asks["qvec"]), matrix(stored["vector"])
                for at in range(0, len(units), 256):
                    about = coded_products(units[at:at + 256], codes, words.value)
                    most = min(int(wanted[at:at + 256].max()), len(codes))
                    best = np.argsort(-about, axis=1, kind="stable")[:, :most]
                    taken = np.arange(most) < wanted[at:at + 256, None]
                    ask = np.repeat(np.arange(at, at + len(about)), taken.sum(axis=1))
                    found["ask"].append(asks["ask"].to_numpy()[ask])
                    found["cosine"].append(_cosines(asked_vectors, vectors, ask, best[taken]))
                    found["row"].append(best[taken])
                    found["about"].append(np.take_along_axis(about, best, axis=1)[taken])
                rows = pa.array(np.concatenate(found["row"]))
                return pa.table({"ask": np.concatenate(found["ask"]), "row": stored["row"].take(rows), "tie": stored["tie"].take(rows),
                                 "about": pa.array(np.concatenate(found["about"]), pa.float32()), "cosine": np.concatenate(found["cosine"])})
            return pa.table({name: pa.array([], kind) for name, kind in zip(found, (pa.int64(), pa.int64(), pa.int64(), pa.float32(), pa.float64()))})

        asks, stored = group_blocks(near, codes, "cell", "cell", 8192)
        spread = lambda df, own, key, other: (df.withColumn(own, F.pmod(F.xxhash64(key), F.col(f"n_{own}")).cast("int"))
                                              .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}").cast("int") - 1))).drop("n_asks", "n_rows"))
        keys = ["cell", "asks", "rows"]
        scanned = (spread(asks, "asks", "ask", "rows").groupBy(*keys).cogroup(spread(stored, "rows", "row", "asks").groupBy(*keys))
                   .applyInArrow(scan, StructType([StructField("ask", LongType()), StructField("row", LongType()), StructField("tie", LongType()), StructField("about", FloatType()), StructField("cosine", DoubleType())])))
        best = Window.partitionBy("ask").orderBy(F.desc("about"), F.desc_nulls_last("tie"), "row")
        chosen = scanned.withColumn("n", F.row_number().over(best)).join(asked.select("ask", qid, "k", "wanted"), "ask").filter(F.col("n") <= F.col("wanted"))
        # Equal cosines share a place here, since only their ids can put them in order.
        place = F.rank().over(Window.partitionBy("ask").orderBy(F.desc("cosine")))
        nearest = chosen.withColumn("place", place).filter(F.col("place") <= F.col("k")).select("row", "ask", qid, "k", "cosine")
        exact = nearest.join(entries.select("row", *ids), "row")
        ranked = Window.partitionBy("ask").orderBy(F.desc("cosine"), *[F.desc_nulls_last(i) for i in ids])
        return exact.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= F.col("k")).select(qid, "rank", *ids, "cosine")

    def open_cells(self, questions: DataFrame, qid: str, ids: Sequence[str], k: str = "k") -> DataFrame:
        """Each question once for each ``cell`` that may hold one of its ``k`` exact best entries.

        An approximate search says how near the k-th hit is at least. Questions and cells meet in blocks of both.
        """
        hits = self.search(questions, qid, ids, k).join(questions.select(qid, F.col(k).alias("wanted")), qid)
        least = hits.groupBy(qid).agg(F.min(F.when(F.col("rank") == F.col("wanted"), F.col("cosine"))).alias("least"))
        asks = checkpointed(questions.filter(F.col(k) > 0).join(least, qid, "left").withColumns(
            {"least": F.coalesce(F.col("least") - ROUNDING, F.lit(-1.0)), "ask": F.monotonically_increasing_id()}))
        cells = self.read("cells").select("cell", "centre", "reach")
        parts = {"asks": 1 + asks.count() // (1 << 14), "cells": 1 + cells.count() // (1 << 12)}
        dealt = lambda df, own, key, other: (df.withColumn(f"{own}_part", F.pmod(F.xxhash64(key), F.lit(parts[own])))
                                             .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts[other] - 1).cast("bigint")))))
        keys = ["asks_part", "cells_part"]
        found = (dealt(asks.select("ask", "qvec", "least"), "asks", "ask", "cells").groupBy(*keys)
                 .cogroup(dealt(cells, "cells", "cell", "asks").groupBy(*keys)).applyInArrow(_open_cells, "ask bigint, cell bigint"))
        return found.join(asks.drop("least"), "ask").drop("ask")

    def search_exactly(self, questions: DataFrame, qid: str, ids: Sequence[str], k: str = "k") -> DataFrame:
        """The exact best ``k`` entries of each question, as :func:`knn_join` finds them, without comparing it with cells
        that can't hold any of them. Questions have one vector each."""
        if not exists(self.spark, f"{self.uri}/cells"):
            return knn_join(questions, self.read("entries"), [qid], ids, "qvec", "vector", k)
        return knn_join(checkpointed(self.open_cells(questions, qid, ids, k)), self.read("entries"), [qid], ids, "qvec", "vector", k, group_q=["cell"], group_c=["cell"])
