"""The vector index as Parquet: metadata, validated and quantised rows, and loads.

Layout under the index folder:

* ``_meta/`` one JSON row: ``index_name, model, dim, similarity``. Created only when
  absent; a load whose model or dimension differs is rejected.
* ``data/full=<n>/`` all entries, and ``data/merge=<n>/`` the entries of one later merge.
  Readers take the highest complete full version and let the merges after it replace
  entries of the same identity; one merged without a vector deletes them. A merge so costs what it brings, not the size of the
  index; every ``MERGES_KEPT`` merges the next one writes a full version. A load that
  fails leaves no half-written index. ``append`` adds files to the current full version.
* ``_cells/`` optional cell centroids (k x dim). Once set, every load assigns each
  entry its nearest cell and writes the data partitioned by ``cell``, so a search
  that probes a few cells reads only their folders.

Entries are identified by ``(answer_id, chunk_no, chunk)`` with nulls equal.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.vectors import all_finite, quantize
from ragloom.operators.cells import assign_cells
from ragloom.operators.loader import Sink, run_bulk_load
from ragloom.operators.search import knn_cells, knn_join, probes_for_recall
from ragloom.sources.storage import exists, list_names
from ragloom.sources.tables import checkpointed

IDENTITY = ["answer_id", "chunk_no", "chunk"]
ENTRY_COLS = IDENTITY + ["em"]
# Merges that readers combine before a full version replaces them.
MERGES_KEPT = 8


def loadable_rows(snapshot: DataFrame, model: str, dim: int, exec_date=None) -> DataFrame:
    """Rows of one date (or all dates) with the index's model and ``dim`` finite components."""
    df = snapshot
    if exec_date is not None:
        df = df.filter(F.col("exec_date") == F.lit(exec_date))
    v = F.col("embedding")
    ok = (F.col("model") == F.lit(model)) & v.isNotNull() & (F.size(v) == F.lit(int(dim))) & all_finite(v)
    return df.filter(ok)


def rejection_reason(model: str, dim: int) -> F.Column:
    """Why a snapshot row cannot be loaded, or null when it can."""
    v = F.col("embedding")
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) == 0, F.lit("empty"))
        .when(F.col("model").isNull() | (F.col("model") != F.lit(model)), F.lit("wrong_model"))
        .when(F.size(v) != F.lit(int(dim)), F.lit("wrong_dim"))
        .when(~all_finite(v), F.lit("non_finite"))
    )


def index_entries(rows: DataFrame, mode: str = "trunc") -> DataFrame:
    """Entries as the index stores them: identity plus the quantised vector ``em``."""
    return rows.select(*IDENTITY, quantize("embedding", mode).alias("em"))


def entry_id(cols=IDENTITY) -> F.Column:
    """A stable document id: SHA-256 of the entry identity (nulls kept distinct from values)."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def action(index_name: str, with_id: bool = False) -> F.Column:
    """The bulk action of a snapshot row: ``{"_index": name, "_source": {"em": [...], "chunk": ...}}``.

    A retried writer task resends its batches, so loads into an external store are
    at least once; ``with_id`` adds ``_id`` (see :func:`entry_id`) so such a store can
    overwrite instead of duplicating.
    """
    source = F.struct(quantize("embedding").alias("em"), F.col("chunk").alias("chunk"))
    fields = [F.lit(index_name).alias("_index")] + ([entry_id().alias("_id")] if with_id else []) + [source.alias("_source")]
    return F.to_json(F.struct(*fields))


def action_json(rows: DataFrame, index_name: str, with_id: bool = False) -> DataFrame:
    """Each row's ids with its bulk action (see :func:`action`)."""
    return rows.select("answer_id", "chunk_no", action(index_name, with_id).alias("action"))


def _same_identity(left: str, right: str):
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in IDENTITY]


def newest_per_identity(entries: DataFrame, order_col: str | None = None) -> DataFrame:
    """One entry per identity: the one with the largest ``order_col``, then the largest vector.

    An aggregation per identity combines map-side, so a heavily repeated identity is
    reduced before the shuffle.
    """
    key = F.struct(*([F.col(order_col)] if order_col else []), F.col("em"))
    best = entries.groupBy(*IDENTITY).agg(F.max_by(F.col("em"), key).alias("em"))
    return best.select(*ENTRY_COLS)


def differences(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Identities whose entries in ``index`` aren't just the one of ``wanted``: ``IDENTITY, em, copies, action``.

    ``em`` is the vector to store (null for a deletion) and ``copies`` the number of entries now. ``action`` is ``insert``,
    ``delete``, ``replace`` (a copy has another vector) or ``trim`` (all copies are right, but there are several). Both sides
    are counted in one aggregation, so an identity with very many copies is reduced before the shuffle.
    """
    held = index.select(*IDENTITY, F.col("em").alias("held"), F.lit(None).cast("array<double>").alias("em"))
    new = wanted.select(*IDENTITY, F.lit(None).cast("array<double>").alias("held"), "em")
    both = held.unionByName(new).groupBy(*IDENTITY).agg(
        F.count("held").alias("copies"), F.min("held").alias("least"), F.max("held").alias("greatest"), F.max("em").alias("em"))
    action = (
        F.when(F.col("copies") == 0, "insert")
        .when(F.col("em").isNull(), "delete")
        .when((F.col("least") != F.col("em")) | (F.col("greatest") != F.col("em")), "replace")
        .when(F.col("copies") > 1, "trim")
    )
    return both.select(*IDENTITY, "em", "copies", action.alias("action")).filter("action IS NOT NULL")


class ParquetIndex:
    """A vector index kept as Parquet folders below ``uri``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    @property
    def meta_uri(self) -> str:
        return f"{self.uri}/_meta"

    @property
    def cells_uri(self) -> str:
        return f"{self.uri}/_cells"

    def _loads(self) -> list[tuple[int, str]]:
        """Number and kind (``full`` or ``merge``) of the committed loads that make up the index, in order."""
        found = []
        for name in list_names(self.spark, f"{self.uri}/data"):
            kind, _, number = name.partition("=")
            if kind in ("full", "merge") and exists(self.spark, f"{self.uri}/data/{name}/_SUCCESS"):
                found.append((int(number), kind))
        found.sort()
        return found[max((k for k, (_, kind) in enumerate(found) if kind == "full"), default=0):]

    def create(self, index_name: str, model: str, dim: int, similarity: str = "cosine") -> dict:
        """Create the metadata if absent; reject a different model, dimension or similarity."""
        row = {"index_name": index_name, "model": model, "dim": int(dim), "similarity": similarity}
        meta = self.spark.createDataFrame([row], "index_name STRING, model STRING, dim INT, similarity STRING")
        meta.coalesce(1).write.mode("ignore").json(self.meta_uri)
        stored = self.metadata()
        for key in ("model", "dim", "similarity"):
            if stored[key] != row[key]:
                raise ValueError(f"index {self.uri} has {key}={stored[key]!r}, not {row[key]!r}")
        return stored

    def metadata(self) -> dict:
        r = self.spark.read.schema("index_name STRING, model STRING, dim INT, similarity STRING").json(self.meta_uri).first()
        return r.asDict()

    def set_cells(self, centroids: np.ndarray) -> None:
        """Store cell centroids once (a k x dim matrix); later loads partition entries by cell.

        Centroids are frozen when set, so cells stay comparable across loads.
        """
        if exists(self.spark, f"{self.cells_uri}/_SUCCESS"):
            return
        rows = [(int(i), [float(x) for x in c]) for i, c in enumerate(np.asarray(centroids))]
        cells = self.spark.createDataFrame(rows, "cell INT, centroid ARRAY<DOUBLE>")
        cells.coalesce(1).write.mode("ignore").parquet(self.cells_uri)

    def centroids(self) -> np.ndarray | None:
        """The stored centroids in cell order (k rows), or None for an index without cells."""
        if not exists(self.spark, f"{self.cells_uri}/_SUCCESS"):
            return None
        rows = self.spark.read.parquet(self.cells_uri).orderBy("cell").collect()
        return np.array([r["centroid"] for r in rows], dtype=np.float64)

    def read(self, with_cells: bool = False) -> DataFrame | None:
        """The current entries, or None before the first load; ``with_cells`` adds ``cell`` where cells are set."""
        loads = [self.spark.read.parquet(f"{self.uri}/data/{kind}={number}") for number, kind in self._loads()]
        if not loads:
            return None
        full, *merges = loads
        cols = ENTRY_COLS + (["cell"] if with_cells and "cell" in full.columns else [])
        if not merges:
            return full.select(*cols)
        brought = functools.reduce(DataFrame.unionByName, [m.select(*cols, F.lit(n).alias("n")) for n, m in enumerate(merges)])
        values = cols[len(IDENTITY):]
        newest = brought.groupBy(*IDENTITY).agg(F.max_by(F.struct(*values), "n").alias("newest")).select(*IDENTITY, "newest.*")
        newest = newest.filter("em IS NOT NULL")
        kept = full.select(*cols).alias("c").join(brought.select(*IDENTITY).alias("i"), _same_identity("c", "i"), "left_anti")
        return kept.unionByName(newest)

    def entries(self) -> DataFrame:
        df = self.read()
        if df is None:
            return self.spark.createDataFrame([], "answer_id BIGINT, chunk_no INT, chunk STRING, em ARRAY<DOUBLE>")
        return df

    def _write(self, df: DataFrame, folder: str, mode: str = "error") -> None:
        """Write entries; with cells, each cell's rows come together first, so that a load makes few files."""
        cents = self.centroids()
        if cents is None:
            df.select(*ENTRY_COLS).write.option("compression", "zstd").mode(mode).parquet(f"{self.uri}/data/{folder}")
            return
        if "cell" not in df.columns:
            placed = assign_cells(df.filter("em IS NOT NULL").select(*ENTRY_COLS), cents, "em").select(*ENTRY_COLS, "cell")
            df = placed.unionByName(df.filter("em IS NULL").select(*ENTRY_COLS, F.lit(-1).alias("cell")))
        rows = df.select(*ENTRY_COLS, "cell").hint("rebalance", "cell")
        rows.write.option("compression", "zstd").mode(mode).partitionBy("cell").parquet(f"{self.uri}/data/{folder}")

    def load(self, entries: DataFrame, mode: str = "merge") -> None:
        """Load entries: ``merge`` upserts by identity, ``append`` adds copies, ``overwrite`` replaces all."""
        if mode not in ("merge", "append", "overwrite"):
            raise ValueError(f"unknown load mode {mode!r}")
        loads = self._loads()
        following = loads[-1][0] + 1 if loads else 0
        if mode == "append":
            if len(loads) > 1:
                self._write(self.read(with_cells=True), f"full={following}")
                loads = self._loads()
            self._write(entries, f"full={loads[0][0] if loads else 0}", "append")
        elif mode == "overwrite" or not loads:
            self._write(newest_per_identity(entries), f"full={following}")
        else:
            self._merge(newest_per_identity(entries))

    def _merge(self, entries: DataFrame) -> None:
        """Let one entry per identity replace the stored ones; one without a vector only deletes them."""
        loads = self._loads()
        following = loads[-1][0] + 1
        self._write(entries, f"merge={following}")
        if len(loads) > MERGES_KEPT:
            self._write(self.read(with_cells=True), f"full={following + 1}")

    def repair(self, entries: DataFrame) -> DataFrame:
        """Make the index hold exactly ``entries``, one for each identity, and write only what differs.

        Returns the writes (see :func:`differences`). The index is compared again afterwards, and what still differs raises an error.
        """
        wanted = newest_per_identity(entries)
        writes = checkpointed(differences(self.entries(), wanted))
        if not writes.isEmpty():
            if self._loads():
                self._merge(writes)
            else:
                self._write(writes, "full=0")
            if not differences(self.entries(), wanted).isEmpty():
                raise RuntimeError(f"index {self.uri} changed during its repair")
        return writes.select(*IDENTITY, "copies", "action")

    def remove_answers(self, answer_ids: DataFrame) -> None:
        """Write the index anew without the entries of the given ``answer_id`` values; entries without an id stay."""
        entries = self.read(with_cells=True)
        if entries is not None:
            following = self._loads()[-1][0] + 1
            self._write(entries.join(answer_ids.select("answer_id"), "answer_id", "left_anti"), f"full={following}")

    def send(self, rows: DataFrame, sink: Sink, report_uri: str, **options) -> DataFrame:
        """Send loadable snapshot rows through the bulk writers and merge exactly those the sink took.

        The writers' rows are kept at ``report_uri``. Returns the report by batch:
        ``writer, batch_no, n_rows, attempts, n_failed``. ``options`` are those of
        :func:`ragloom.operators.loader.run_bulk_load`.
        """
        # Ids travel as text, since pandas would turn a nullable whole number into a float.
        ids = {name: rows.schema[name].dataType for name in IDENTITY}
        docs = rows.select(*[F.col(name).cast("string").alias(name) for name in IDENTITY], quantize("embedding").alias("em"),
                           action(self.metadata()["index_name"]).alias("action"))
        sent = run_bulk_load(docs, sink, report_uri, per_row=ENTRY_COLS, **options)
        self.load(sent.filter("loaded").select(*[F.col(name).cast(kind).alias(name) for name, kind in ids.items()], "em"))
        return sent.groupBy("writer", "batch_no").agg(
            F.count(F.lit(1)).cast("int").alias("n_rows"), F.max("attempts").alias("attempts"),
            F.count_if(~F.col("loaded")).cast("int").alias("n_failed"))

    def search(self, queries: DataFrame, qid, k_col: str = "k", qvec: str = "qvec", num_candidates: int | str = 0, n_probe: int = 1,
               recall: float | None = None) -> DataFrame:
        """Top-k entries per query by cosine against the stored (quantised) vectors.

        With cells, each query probes its nearest cells until ``num_candidates`` rows
        are covered (cell sizes come from the partition column alone); without cells
        the search is exact. With ``recall``, as many cells are probed as held that share
        of the exact hits of a sample of the queries.
        """
        data = self.read(with_cells=True)
        if data is None:
            raise ValueError(f"index {self.uri} holds no entries")
        cents = self.centroids()
        if cents is None or "cell" not in data.columns:
            return knn_join(queries, data, qid, IDENTITY, qvec, "em", k_col)
        if recall is not None:
            n_probe = max(n_probe, probes_for_recall(queries, data, cents, qid, IDENTITY, qvec, "em", k_col, recall))
        sizes = np.zeros(len(cents), dtype=np.int64)
        for r in data.groupBy("cell").count().collect():
            sizes[r["cell"]] = r["count"]
        return knn_cells(queries, data, cents, qid, IDENTITY, qvec, "em", k_col, n_probe,
                         cell_sizes=sizes, num_candidates=num_candidates)


def stale_entries(index: DataFrame, latest_rows: DataFrame) -> DataFrame:
    """Index entries whose identity has no row in ``latest_rows``."""
    return index.alias("c").join(latest_rows.select(*IDENTITY).alias("i"), _same_identity("c", "i"), "left_anti")
