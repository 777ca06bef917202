"""Index cells: spherical k-means centroids and the assignment of vectors to them.

Centroids are a small k x dim matrix, the only thing that returns to the driver in
each round; vectors stay distributed. Each round is one Spark job: every partition
assigns its vectors and emits its per-cell partial sums as at most k x (dim + 1)
rows, which a small aggregation combines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators.search import nearest_cells
from ragloom.sources.shipping import ship_package


# Gain of a round below which cells are good enough to search by.
SEARCH_GAIN = 1e-3


def _cell_sums(vectors: DataFrame, vec_col: str, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One round's per-cell sums and counts.

    Each partition assigns its vectors and emits only its partial sums as at most
    k x (dim + 1) rows (position -1 carries the count), so the shuffle is tiny.
    """
    k, dim = cents.shape
    shared = vectors.sparkSession.sparkContext.broadcast(np.asarray(cents, dtype=np.float64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cents_here = shared.value
        cnorm = np.linalg.norm(cents_here, axis=1)
        total = np.zeros((k, dim))
        count = np.zeros(k, dtype=np.int64)
        for whole in batches:
            for start in range(0, len(whole), 1024):
                pdf = whole.iloc[start:start + 1024]
                if len(pdf) == 0:
                    continue
                mat = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[vec_col].to_numpy()])
                mat = mat / np.linalg.norm(mat, axis=1)[:, None]
                cos = (mat @ cents_here.T) / cnorm[None, :]
                cell = np.argmax(cos, axis=1)
                np.add.at(total, cell, mat)
                count += np.bincount(cell, minlength=k)
        cells, pos = np.nonzero(np.c_[count[:, None] > 0, np.repeat(count[:, None] > 0, dim, axis=1)])
        values = np.where(pos == 0, count[cells], total[cells, pos - 1])
        yield pd.DataFrame({"cell": cells.astype(np.int32), "pos": (pos - 1).astype(np.int32),
                            "s": values.astype(np.float64)})

    part = vectors.select(vec_col).mapInPandas(run, "cell INT, pos INT, s DOUBLE")
    rows = part.groupBy("cell", "pos").agg(F.sum("s").alias("s")).collect()
    shared.unpersist()
    total = np.zeros((k, dim))
    counts = np.zeros(k, dtype=np.int64)
    for r in rows:
        if r["pos"] < 0:
            counts[r["cell"]] = int(round(r["s"]))
        else:
            total[r["cell"], r["pos"]] = r["s"]
    return total, counts


def _distinct_units(rows, vec_col: str, k: int) -> list:
    """The first ``k`` distinct unit vectors among ``rows``, in order."""
    seen, out = set(), []
    for r in rows:
        v = np.asarray(r[vec_col], dtype=np.float64)
        u = v / np.linalg.norm(v)
        key = tuple(u)
        if key not in seen:
            seen.add(key)
            out.append(u)
        if len(out) == k:
            break
    return out


def train_cells(vectors: DataFrame, vec_col: str = "embedding", k: int = 16, least_gain: float = 1e-12, seed: int = 17) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means (Dhillon and Modha, 2001) over unit-scaled vectors.

    Seeds are ``k`` distinct vectors picked by a seeded hash. Each round assigns
    every vector to the centroid of highest cosine (ties to the lower cell) and
    moves each centroid to the normalised sum of its members; an empty cell is
    re-seeded with the vector farthest from its centroid. No round lowers the vectors'
    total cosine to their centroids; training ends when a round raises it by no more
    than the share ``least_gain``. The default means that the assignment no longer
    changes; for search, where cells need not be exact, :data:`SEARCH_GAIN` saves rounds
    at any size. Returns ``(centroids, member counts)``.
    """
    ship_package(vectors.sparkSession)
    # Vectors are scaled to unit length inside the NumPy steps; Spark never materialises them.
    raw = vectors.select(vec_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        order = [F.xxhash64(F.col(vec_col), F.lit(seed)), F.col(vec_col)]
        seeds = _distinct_units(raw.orderBy(*order).limit(4 * k).collect(), vec_col, k)
        if len(seeds) < k:
            seeds = _distinct_units(raw.distinct().orderBy(*order).limit(4 * k).collect(), vec_col, k)
        cents = np.array(seeds, dtype=np.float64)
        k = len(cents)
        total, reseeded = -np.inf, False
        while True:
            sums, counts = _cell_sums(raw, vec_col, cents)
            empty = np.flatnonzero(counts == 0)
            if len(empty):
                assigned = nearest_cells(raw, cents, vec_col, 1, "cell", cos_col="cos")
                far = assigned.orderBy(F.col("cos").asc(), F.col(vec_col)).limit(len(empty)).collect()
                for cell, row in zip(empty, far):
                    v = np.asarray(row[vec_col], dtype=np.float64)
                    sums[cell] = v / np.linalg.norm(v)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            cents = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), cents)
            # The norm of a cell's sum is its members' total cosine to the new centroid.
            before, total = total, float(norms[counts > 0].sum())
            # A cell that stays empty after a new seed has no direction of its own left.
            if total <= before + least_gain * abs(total) and (reseeded or not len(empty)):
                return cents, counts
            reseeded = len(empty) > 0
    finally:
        raw.unpersist()


def assign_cells(vectors: DataFrame, centroids: np.ndarray, vec_col: str = "embedding") -> DataFrame:
    """Add ``cell`` (the centroid of highest cosine, ties to the lower) and ``cosine`` to it."""
    return nearest_cells(vectors, centroids, vec_col, 1, "cell", cos_col="cosine")
