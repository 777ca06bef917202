"""Similarity search: exact and cell-probing cosine top-k for whole tables of questions.

Exact search compares every question with every stored vector, so its cost is
questions x vectors x dimension whatever the plan. The plan keeps that work
distributed and its memory bounded:

1. Questions are hashed into ``NQ`` blocks and vectors into ``NC`` blocks, sized
   from row counts (:func:`plan_blocks`): large blocks keep the copies few, and
   blocks are split further only while task slots sit idle. Each question is
   repeated once per vector block and each vector once per question block
   (``explode`` of a block range, no join).
2. ``cogroup`` brings each (question block, vector block) pair into one task, which
   walks it in sub-blocks of matrix products and keeps only a running best k per
   question, so memory stays bounded whatever the block size.
3. A window per question merges the ``NC`` local lists into the final top k.

No pair is ever written as a row and no side is broadcast. Ties go to the higher
ids: cosine descending, then the vector's ids descending, nulls last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from ragloom.functions.prompts import HIT_PREFIX
from ragloom.functions.vectors import all_finite, cosine, similarity_score, sum_squares
from ragloom.operators.ranking import global_position
from ragloom.sources.shipping import ship_package
from ragloom.sources.snapshots import embedding_checkpoint
from ragloom.sources.tables import checkpointed, work_dir

DEFAULT_K = 10
# Cells whose centroids one index has at most, so that their matrix stays small; larger tables get a tree of cells.
MOST_CELLS = 4096
# Partitions for each pair of blocks in an exact search, which keep two pairs from meeting in one by their hashes.
TASKS_PER_PAIR = 4
# Rows of either side that one task compares at most. Its memory follows this number, the copies that are shuffled its inverse.
MAX_BLOCK = 32_768
# Cells that a search names in the filter on its scan.
LISTED_CELLS = 1000


def valid_vectors(df: DataFrame, vec_col: str = "embedding", dim: int | None = None) -> DataFrame:
    """Rows whose vector is non-null, of length ``dim``, all finite, with a non-zero norm."""
    v = F.col(vec_col)
    cond = v.isNotNull() & all_finite(v) & (sum_squares(v) > 0)
    if dim is not None:
        cond = cond & (F.size(v) == F.lit(int(dim)))
    return df.filter(cond)


def topn_k(topn: str = "topn", default: int = DEFAULT_K):
    """Hits wanted: ``topn``, with null meaning ``default``."""
    return F.coalesce(F.col(topn), F.lit(int(default))).cast("int")


def plan_blocks(n_q: int, n_c: int, slots: int, max_block: int = MAX_BLOCK, min_work: float = 2e7) -> tuple[int, int]:
    """Block counts ``(NQ, NC)`` for comparing ``n_q`` questions with ``n_c`` vectors.

    The shuffle moves every vector NQ times and every question NC times, so blocks are
    as large as memory allows (``max_block`` rows). While there are idle task slots
    and a block pair is still big work (``min_work`` pairs), the side whose copies are
    cheaper to make is split further.
    """
    nq = max(1, math.ceil(n_q / max_block))
    nc = max(1, math.ceil(n_c / max_block))
    while nq * nc < slots:
        bq, bc = n_q / nq, n_c / nc
        if bq * bc < min_work:
            break
        if n_c <= n_q and bq >= 2:
            nq += 1
        elif bc >= 2:
            nc += 1
        elif bq >= 2:
            nq += 1
        else:
            break
    return nq, nc


def _as_matrix(series: pd.Series) -> np.ndarray:
    """Vectors as the rows of a matrix, in single precision if they are stored so."""
    vectors = series.to_numpy()
    kind = np.float32 if np.asarray(vectors[0]).dtype == np.float32 else np.float64
    out = np.empty((len(vectors), len(vectors[0])), dtype=kind)
    for at in range(0, len(vectors), _ROWS):
        out[at:at + _ROWS] = np.stack([np.asarray(v, dtype=kind) for v in vectors[at:at + _ROWS]])
    return out


# Vectors that are converted at once.
_ROWS = 4096

# Candidates are screened with a float32 product of unit vectors, whose error is far
# below this margin; every candidate is then re-scored pair by pair in float64.
_MARGIN = 1e-4


# Pairs that are re-scored at once.
_PAIRS = 1 << 12


def _with_units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors with their lengths in float64 and, for screening, scaled to unit length in float32."""
    lengths, units = np.empty(len(vectors)), np.empty(vectors.shape, dtype=np.float32)
    for at in range(0, len(vectors), _ROWS):
        part = vectors[at:at + _ROWS].astype(np.float64)
        lengths[at:at + _ROWS] = np.sqrt(np.einsum("ij,ij->i", part, part))
        units[at:at + _ROWS] = part / lengths[at:at + _ROWS, None]
    return vectors, lengths, units


def _best_rows(asked: tuple, stored: tuple, k: int, c_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` stored vectors of each question: question, position and cosine, best first by question.

    Both sides come from :func:`_with_units`. Stored vectors are screened ``c_rows`` at a time. Only pairs that may
    still be among the best are re-scored, with a fixed formula per pair, so a pair gets the same cosine whatever it is
    compared with and exact ties stay ties. Of equal cosines the lower position wins.
    """
    (qmat, qnorm, qunit), (cmat, cnorm, cunit) = asked, stored
    n = len(qmat)
    row, col, cos = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    least = np.full(n, -np.inf, dtype=np.float32)
    for c0 in range(0, len(cmat), c_rows):
        screen = qunit @ cunit[c0:c0 + c_rows].T
        near = screen >= least[:, None]
        if screen.shape[1] > k and np.count_nonzero(near) > 2 * k * n:
            kth = np.partition(screen, -k, axis=1)[:, -k]
            near = screen >= np.maximum(least, kth - np.float32(_MARGIN))[:, None]
        found = np.flatnonzero(near)
        for at in range(0, len(found), _PAIRS):
            r, c = np.divmod(found[at:at + _PAIRS], screen.shape[1])
            c += c0
            dots = np.einsum("ij,ij->i", qmat[r].astype(np.float64), cmat[c].astype(np.float64))
            row, col, cos = np.concatenate([row, r]), np.concatenate([col, c]), np.concatenate([cos, dots / (qnorm[r] * cnorm[c])])
            order = np.lexsort((col, -cos, row))
            ends = np.cumsum(np.bincount(row, minlength=n))
            place = np.arange(len(row)) - np.concatenate([[0], ends[:-1]])[row[order]]
            order = order[place < k]
            row, col, cos = row[order], col[order], cos[order]
        if len(found):
            held = np.bincount(row, minlength=n)
            full = held == k
            least[full] = cos[np.cumsum(held)[full] - 1] - _MARGIN
    return row, col, cos


def _copies_before(vectors: np.ndarray) -> np.ndarray:
    """How many equal vectors come before each one."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    order = np.argsort(whole, kind="stable")
    differs = [whole[order[at:at + _ROWS]] != whole[order[at - 1:at - 1 + len(order[at:at + _ROWS])]] for at in range(1, len(order), _ROWS)]
    begins = np.flatnonzero(np.concatenate([[True], *differs]))
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return out


def _empty(cols: Sequence[str]) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series([], dtype=object) for c in cols})


def _kernel(qid, tie_col, qvec, cvec, k_col, out_cols, q_rows: int = 256, c_rows: int = 4096):
    """Local top-k per question for one block pair; corpus rows carry only their tie rank."""

    def run(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(cdf) == 0:
            return _empty(out_cols)
        cdf = cdf.sort_values(tie_col, kind="mergesort")
        ties, vectors = cdf[tie_col].to_numpy(), _as_matrix(cdf[cvec])
        # Questions that want alike many hits go together, fewer at once the more they want.
        qdf = qdf.sort_values(k_col, kind="mergesort")
        ks = np.minimum(qdf[k_col].to_numpy().astype(np.int64), len(cdf))
        # Of equal vectors the first win all ties, so those behind the most hits wanted can't be among them.
        reachable = _copies_before(vectors) < ks[-1]
        if not reachable.all():
            ties, vectors = ties[reachable], vectors[reachable]
        stored = _with_units(vectors)
        frames, end = [], len(qdf)
        while end > 0 and ks[end - 1] > 0:
            kmax = int(ks[end - 1])
            start = max(0, end - max(1, min(q_rows, _PAIRS // kmax)))
            part, k_part = qdf.iloc[start:end], ks[start:end]
            end = start
            rows, cols, cosines = _best_rows(_with_units(_as_matrix(part[qvec])), stored, kmax, c_rows)
            first = np.searchsorted(rows, np.arange(len(part)))
            wanted = np.arange(len(rows)) - first[rows] < k_part[rows]
            rows, cols, cosines = rows[wanted], cols[wanted], cosines[wanted]
            frame = {c: part[c].to_numpy()[rows] for c in qid}
            frame[k_col] = part[k_col].to_numpy()[rows]
            frame[tie_col] = ties[cols]
            frame["cosine"] = cosines
            frames.append(pd.DataFrame(frame))
        if not frames:
            return _empty(out_cols)
        return pd.concat(frames[::-1], ignore_index=True)[list(out_cols)]

    return run


def group_blocks(q: DataFrame, c: DataFrame, group_q: str, group_c: str, max_block: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the block counts of their group, ``n_asks`` and ``n_rows``, for comparisons within equal groups (cells).

    A group only meets its own rows, so its blocks are planned from its own sizes. The
    counts are written as a table of one row per group and joined on; Spark broadcasts it
    only while it is small. Groups that stand on one side alone drop out here.
    """
    blocks = lambda df, group, name: df.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count(F.lit(1)) / max_block).alias(name))
    counts = blocks(q, group_q, "n_asks").join(blocks(c, group_c, "n_rows"), "_group")
    counts = embedding_checkpoint(counts, work_dir(q.sparkSession, "search-blocks"))
    joined = lambda df, group: df.join(counts, F.col(group) == F.col("_group")).drop("_group")
    return joined(q, group_q), joined(c, group_c)


def knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    qid: Sequence[str],
    cid: Sequence[str],
    qvec: str = "qvec",
    cvec: str = "cvec",
    k_col: str = "k",
    group_q: Sequence[str] = (),
    group_c: Sequence[str] = (),
    max_block: int = MAX_BLOCK,
) -> DataFrame:
    """Best ``k`` corpus rows per query by cosine: ``qid..., rank, cid..., cosine``.

    Queries need ``k_col`` (rows with k <= 0 give nothing) and both sides need
    non-zero, finite vectors of one length. ``group_q``/``group_c`` restrict the
    comparison to rows with equal group values (used for cell probing); without
    them every query meets every corpus row.
    """
    spark = queries.sparkSession
    ship_package(spark)
    qid, cid = list(qid), list(cid)
    q = queries.filter(F.col(k_col) > 0).select(*qid, *group_q, F.col(k_col).cast("int").alias(k_col), qvec)
    # Corpus rows get a dense tie rank once (0 wins every tie); only that integer travels
    # through the kernel and the merge, and ids and text join back for the final top k.
    ranked = global_position(corpus.select(*cid, *group_c, cvec), [F.col(x).desc_nulls_last() for x in cid], "_tie")
    c = ranked.select("_tie", *group_c, cvec)

    def block_of(cols: Sequence[str], n: str):
        return F.pmod(F.xxhash64(*cols), F.col(n)).cast("int")

    def replicate(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))

    pairs = None
    if group_q:
        if len(group_q) != 1 or len(group_c) != 1:
            raise ValueError("grouped search takes one group column per side")
        q, c = (df.withColumnsRenamed({"n_asks": "_nq", "n_rows": "_nc"}) for df in group_blocks(q, c, group_q[0], group_c[0], max_block))
    else:
        nq, nc = plan_blocks(q.count(), c.count(), spark.sparkContext.defaultParallelism, max_block)
        pairs = nq * nc
        q, c = (df.withColumn("_nq", F.lit(nq)).withColumn("_nc", F.lit(nc)) for df in (q, c))
    q = q.withColumn("_qb", block_of(qid, "_nq")).withColumn("_cb", replicate("_nc")).drop("_nq", "_nc")
    c = c.withColumn("_cb", block_of(["_tie"], "_nc")).withColumn("_qb", replicate("_nq")).drop("_nq", "_nc")
    keys_q = [*group_q, "_qb", "_cb"]
    keys_c = [*group_c, "_qb", "_cb"]
    if pairs:
        # A block pair is much work on little data. With a fixed number of partitions few pairs share a task.
        q, c = q.repartition(TASKS_PER_PAIR * pairs, *keys_q), c.repartition(TASKS_PER_PAIR * pairs, *keys_c)

    q_fields = {f.name: f for f in q.schema.fields}
    out_fields = [q_fields[x] for x in qid] + [q_fields[k_col]] + [StructField("_tie", LongType()), StructField("cosine", DoubleType())]
    out_schema = StructType([StructField(f.name, f.dataType, True) for f in out_fields])
    out_cols = [f.name for f in out_schema.fields]
    kernel = _kernel(qid, "_tie", qvec, cvec, k_col, out_cols)

    partial = q.groupBy(*keys_q).cogroup(c.groupBy(*keys_c)).applyInPandas(kernel, out_schema)
    w = Window.partitionBy(*qid).orderBy(F.col("cosine").desc(), F.col("_tie").asc())
    top = partial.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= F.col(k_col))
    hits = top.join(ranked.select("_tie", *cid), "_tie")
    return hits.select(*qid, "rank", *cid, "cosine")


def with_score(hits: DataFrame) -> DataFrame:
    """Add the index's rounded score for each cosine."""
    return hits.withColumn("score", similarity_score("cosine"))


def top_k_similar(corpus: DataFrame, vector: Sequence[float], k: int = DEFAULT_K, cid: Sequence[str] = ("answer_id", "chunk_no", "chunk"), cvec: str = "embedding") -> DataFrame:
    """Best ``k`` rows for a single question vector; planned as a distributed top-k."""
    qv = F.array(*[F.lit(float(x)) for x in vector])
    scored = valid_vectors(corpus, cvec).withColumn("cosine", cosine(F.col(cvec), qv)).filter(F.col("cosine").isNotNull())
    order = [F.col("cosine").desc()] + [F.col(x).desc_nulls_last() for x in cid]
    top = scored.orderBy(*order).limit(int(k))
    return top.select(*cid, "cosine")


def assemble_context(questions: DataFrame, hits: DataFrame, qid: str = "ask_id", chunk_col: str = "chunk") -> DataFrame:
    """Per question, ``n_hits`` and the hits joined best first as ``"\\n AI: " + chunk``.

    Questions without hits get ``""``. The per-question list is bounded by its k.
    """
    pieces = hits.groupBy(qid).agg(
        F.count(F.lit(1)).cast("int").alias("n_hits"),
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(chunk_col).alias("c")))).alias("_hits"),
    )
    context = F.array_join(F.transform(F.col("_hits"), lambda h: F.concat(F.lit(HIT_PREFIX), h["c"])), "")
    joined = questions.join(pieces, qid, "left")
    return joined.withColumn("n_hits", F.coalesce(F.col("n_hits"), F.lit(0)).cast("int")).withColumn(
        "context", F.coalesce(F.when(F.col("_hits").isNotNull(), context), F.lit(""))
    ).drop("_hits")


def repeated_rows(pdf: pd.DataFrame, rows: np.ndarray, added: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
    """The rows at the positions ``rows`` with ``added`` columns, few at once, since each comes with all its columns every time."""
    for at in range(0, len(rows), _ROWS):
        new = {name: values[at:at + _ROWS] for name, values in added.items()}
        yield pdf.iloc[rows[at:at + _ROWS]].reset_index(drop=True).assign(**new)


def nearest_cells(
    df: DataFrame,
    centroids: np.ndarray,
    vec_col: str,
    n_probe: int = 1,
    cell_col: str = "cell",
    cos_col: str | None = None,
    cell_sizes: Sequence[int] | None = None,
    min_candidates: int | str = 0,
) -> DataFrame:
    """One row per probed cell: the centroids of highest cosine first (ties to the lower cell).

    At least ``n_probe`` cells are probed; with ``cell_sizes``, further cells are added,
    nearest first, until the probed cells hold ``min_candidates`` vectors (a number,
    or the name of a column giving each row its own budget). Centroids
    are a small, fixed k x dim matrix shipped with the task; each Arrow batch of rows
    is scored against them with one matrix product.
    """
    ship_package(df.sparkSession)
    cents_local = np.asarray(centroids, dtype=np.float64)
    n_cells = len(cents_local)
    # Exactly k x dim doubles, sent once per executor rather than with every task.
    shared = df.sparkSession.sparkContext.broadcast(cents_local)
    n_probe = int(max(1, min(n_probe, n_cells)))
    sizes = np.asarray(cell_sizes if cell_sizes is not None else np.zeros(n_cells), dtype=np.int64)
    fields = list(df.schema.fields) + [StructField(cell_col, IntegerType(), False)]
    if cos_col:
        fields.append(StructField(cos_col, DoubleType(), True))
    schema = StructType(fields)

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), 256):
                yield pdf.iloc[start:start + 256]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cents = shared.value
        cnorm = np.linalg.norm(cents, axis=1)
        for pdf in slices(batches):
            if len(pdf) == 0:
                continue
            mat = _as_matrix(pdf[vec_col]).astype(np.float64)
            norm = np.linalg.norm(mat, axis=1)
            cos = (mat @ cents.T) / (norm[:, None] * cnorm[None, :])
            order = np.argsort(-cos, axis=1, kind="stable")
            if isinstance(min_candidates, str):
                budget = pdf[min_candidates].to_numpy().astype(np.int64)
            else:
                budget = np.full(len(pdf), int(min_candidates), dtype=np.int64)
            if (budget > 0).any():
                covered = np.cumsum(sizes[order], axis=1)
                reach = (covered < budget[:, None]).sum(axis=1) + 1
                take = np.minimum(np.maximum(reach, n_probe), n_cells)
            else:
                take = np.full(len(pdf), n_probe)
            rows = np.repeat(np.arange(len(pdf)), take)
            cells = np.concatenate([order[i, : take[i]] for i in range(len(pdf))])
            added = {cell_col: cells.astype(np.int32)} | ({cos_col: cos[rows, cells]} if cos_col else {})
            yield from repeated_rows(pdf, rows, added)

    return df.mapInPandas(run, schema)


def cell_count(n_vectors: int, num_candidates: int) -> int:
    """Number of index cells: about sqrt(n), but no smaller than ~2 x num_candidates per cell and never over ``MOST_CELLS``."""
    return int(max(1, min(math.isqrt(max(1, n_vectors)), n_vectors // max(1, 2 * num_candidates), MOST_CELLS)))


def knn_cells(
    queries: DataFrame,
    index: DataFrame,
    centroids: np.ndarray,
    qid: Sequence[str],
    cid: Sequence[str],
    qvec: str = "qvec",
    cvec: str = "em",
    k_col: str = "k",
    n_probe: int = 1,
    cell_col: str = "cell",
    cell_sizes: Sequence[int] | None = None,
    num_candidates: int | str = 0,
    max_block: int = MAX_BLOCK,
) -> DataFrame:
    """Approximate top-k: compare each query only with the rows of its nearest cells.

    This is an inverted-file search (Jegou, Douze and Schmid, 2011). The index rows
    carry their ``cell``; each query probes its ``n_probe`` nearest cells, and more
    until they hold ``num_candidates`` rows when ``cell_sizes`` are given. The exact
    kernel of :func:`knn_join` runs per cell, so a large cell is still split into
    bounded blocks, and returned cosines are exact for the pairs compared. Rows of other cells
    are left out first: with an index partitioned by cell, they aren't even read.
    """
    probes = checkpointed(nearest_cells(queries, centroids, qvec, n_probe, cell_col, cell_sizes=cell_sizes, min_candidates=num_candidates))
    named = [row[0] for row in probes.select(cell_col).distinct().limit(LISTED_CELLS + 1).collect()]
    if len(named) <= LISTED_CELLS:
        index = index.filter(F.col(cell_col).isin(named))
    else:
        index = index.join(probes.select(cell_col).distinct(), cell_col, "left_semi")
    return knn_join(probes, index, qid, cid, qvec, cvec, k_col, group_q=[cell_col], group_c=[cell_col], max_block=max_block)


def probes_for_recall(queries: DataFrame, index: DataFrame, centroids: np.ndarray, qid: Sequence[str], cid: Sequence[str],
                      qvec: str, cvec: str, k_col: str, recall: float, sample: int = 256, cell_col: str = "cell") -> int:
    """The fewest nearest cells per query that hold a share of ``recall`` of the exact hits.

    Measured on up to ``sample`` queries, chosen by a hash of their ids: an exact search gives their hits, and each hit
    counts with the place of its cell in the query's order of cells. Only one number comes back to the driver.
    """
    some = checkpointed(queries.orderBy(F.xxhash64(*qid), *qid).limit(sample))
    exact = knn_join(some, index, qid, [*cid, cell_col], qvec, cvec, k_col)
    order = nearest_cells(some.select(*qid, qvec), centroids, qvec, len(centroids), cell_col, cos_col="_cos")
    nearest_first = Window.partitionBy(*qid).orderBy(F.col("_cos").desc(), cell_col)
    places = order.select(*qid, cell_col, F.row_number().over(nearest_first).alias("place"))
    return exact.join(places, [*qid, cell_col]).agg(F.expr(f"percentile_disc({float(recall)}) WITHIN GROUP (ORDER BY place)")).first()[0] or 1


def hit_lookup(hits: DataFrame, chunks: DataFrame, key: str = "chunk_ord", qid: str = "ask_id") -> DataFrame:
    """Resolve hits that carry only a chunk position to the chunk, keeping rank order.

    ``hits`` holds ``qid, rank, key``; ``chunks`` holds ``key`` and the chunk's columns. A hit
    whose position is null or names no chunk keeps its row, with nulls for the chunk.
    """
    return hits.join(chunks, key, "left").select(qid, "rank", key, *[c for c in chunks.columns if c != key]).orderBy(qid, "rank")
