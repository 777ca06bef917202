"""The tree of shared conversation beginnings, with what a cache of them would save.

A node is a distinct sequence of first turns. Its digest is the exclusive or of a hash for each turn and its place, so
equal beginnings get equal digests wherever they are computed. Equal conversations are counted once with their number
before they are dealt into shards. Each shard gives its nodes slots by a minimal perfect hash, spreads the counts into flat
arrays and adds them up from the deepest nodes to the root through the slots of their parents; sums over shards finish them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ragloom.llm.tables import saved
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: Turns of distinct conversations in one shard.
SHARD_TURNS = 1 << 20
#: Width of the ranges of ids whose members are listed together before a node's list is hashed.
ID_RANGE = 1024


class SlotTable:
    """A minimal perfect hash of distinct keys, given as rows of two unsigned numbers.

    Each level hashes the keys left over into twice as many places. A key alone in its place gets the next free slot, the
    others go on to the next level. A slot is only returned for the key that it was given to.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels, left = np.empty_like(keys), [], keys
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left))[places] == 1
            first = len(keys) - len(left)
            slots = np.full(2 * len(left), -1)
            slots[places[alone]] = np.arange(first, first + alone.sum())
            self.keys[first:first + alone.sum()] = left[alone]
            self.levels.append(slots)
            left = left[~alone]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ keys[:, 1]
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for a key that has none."""
        found = np.full(len(keys), -1)
        for level, slots in enumerate(self.levels):
            rows = np.flatnonzero(found < 0)
            slot = slots[self._places(keys[rows], level, len(slots))]
            own = (slot >= 0) & (self.keys[slot] == keys[rows]).all(axis=1)
            found[rows[own]] = slot[own]
        return found


def add_up(depths: np.ndarray, parents: np.ndarray, sums: np.ndarray) -> None:
    """Add each node's row of ``sums`` to its parent's, deepest nodes first; the root's parent is -1."""
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        inner = level[parents[level] >= 0]
        np.add.at(sums, parents[inner], sums[inner])


def _shard_sums(table: pa.Table) -> pa.Table:
    """Sums over the subtrees of a shard's nodes, and each home node's parent."""
    column = lambda name: table[name].to_numpy()
    digests = lambda a, b: np.stack([column(a), column(b)], axis=1).view(np.uint64)
    own = digests("high", "low")
    nodes = SlotTable(own)
    slots = nodes.slots(own)
    size = len(own)
    depths, parents, first, sums = np.empty(size, np.int64), np.empty(size, np.int64), np.empty(size, np.int64), np.zeros((size, 2), np.int64)
    depths[slots], first[slots] = column("depth"), column("conv_id")
    parents[slots] = np.where(column("depth") > 0, nodes.slots(digests("parent_high", "parent_low")), -1)
    sums[slots] = np.stack([column("leaf"), column("saved")], axis=1)
    add_up(depths, parents, sums)
    # Children are counted where their node is at home, so that each counts once.
    children = np.zeros(size, np.int64)
    at_home = np.zeros(size, bool)
    at_home[slots] = column("home")
    np.add.at(children, parents[at_home & (parents >= 0)], 1)
    above = np.where(parents >= 0, first[parents], 0)[slots]
    return pa.table({"high": table["high"], "low": table["low"], "n_children": children[slots], "n_leaves": sums[slots, 0],
                     "saved_tokens": sums[slots, 1], "parent_conv_id": pa.array(above, mask=~column("home") | (column("depth") == 0))})


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, whose parts come together and in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (high, low) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = [("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], names=[n for n, _ in kinds])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, two hashes of its role and text, and its words: ``conv_id, place, a, b, words``.

    Turns are ordered by ``turn``, nulls first, and by their hashes where they share it. Repeated rows are turns of their
    own. Null roles and texts count as empty; rows without a ``conv_id`` take no part. No text leaves its task.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.xxhash64(F.lit(seed), *said).alias(name) for seed, name in enumerate("ab")],
        F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    return hashed.select("conv_id", (F.row_number().over(in_order) - 1).alias("place"), "a", "b", "words")


def with_shared_heads(turns: DataFrame, family: int, most: int) -> DataFrame:
    """Conversations whose first turns are replaced by those of the first conversation of their family.

    ``turns`` are :func:`numbered_turns`. Conversation ``c`` begins with ``h`` turns of conversation ``c - c % family``, or
    all if it has fewer, and goes on with its own turns after its first ``h``; ``h`` is the checksum of its id modulo
    ``most + 1``. A conversation left without turns keeps one row, with a null ``place``.
    """
    shared = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(most + 1))
    heads = (turns.filter((F.col("conv_id") % family == 0) & (F.col("place") < most)).groupBy(F.col("conv_id").alias("base"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "a", "b", "words"))).alias("head")))
    own = turns.filter(F.col("place") >= shared).select("conv_id", F.lit(1).alias("part"), "place", "a", "b", "words")
    begun = (turns.filter("place = 0").select("conv_id", shared.alias("shared"), (F.col("conv_id") - F.col("conv_id") % family).alias("base"))
             .join(heads, "base", "left")
             .select("conv_id", F.explode_outer(F.slice("head", F.lit(1), F.col("shared").cast("int"))).alias("turn"))
             .select("conv_id", F.lit(0).alias("part"), "turn.*"))
    joined = own.unionByName(begun)
    # A conversation whose head is empty has one row without a place there, which stands for the empty beginning.
    count = F.count("place").over(Window.partitionBy("conv_id").orderBy("part", F.asc_nulls_first("place")))
    return joined.select("conv_id", F.when(F.col("place").isNotNull(), count - 1).alias("place"), "a", "b", "words")


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included: ``conv_id, depth, high, low, words, parent_high, parent_low``."""
    turns = turns.filter("place IS NOT NULL").unionByName(
        turns.groupBy("conv_id").agg(F.lit(-1).cast("bigint").alias("place")), allowMissingColumns=True)
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digest = lambda seed: F.coalesce(F.bit_xor(F.when(F.col("place") >= 0, F.xxhash64(F.lit(seed), "place", "a", "b"))).over(so_far), F.lit(0))
    own = turns.select("conv_id", (F.col("place") + 1).alias("depth"), digest(0).cast("bigint").alias("high"), digest(1).cast("bigint").alias("low"),
                       F.coalesce("words", F.lit(0)).alias("words"))
    before = Window.partitionBy("conv_id").orderBy("depth")
    return own.select("*", F.lag("high", 1, 0).over(before).alias("parent_high"), F.lag("low", 1, 0).over(before).alias("parent_low"),
                      F.lead("depth").over(before).isNull().alias("ends"))


def conversation_tree(turns: DataFrame, job: str = "conversation-tree") -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has the columns of :func:`numbered_turns`; a null ``place`` stands for a conversation without turns. ``conv_id``
    is the smallest conversation that begins so, and ``parent_conv_id`` that of the beginning one turn shorter. ``n_convs``,
    ``n_children`` and ``n_leaves`` count conversations, next longer beginnings, and beginnings of the subtree that nothing
    continues. ``saved_tokens`` adds up, over the subtree, the words of each last turn times the conversations that could reuse
    it. ``ends_sha256`` is the SHA-256 of the comma-joined ids of the conversations that end there. No turns give no rows.

    A conversation's turns are put in order by one task and stay in one shard, at about 100 bytes a turn.
    """
    ship_package(turns.sparkSession)
    node = ["high", "low"]
    rows = saved(beginnings(turns), job)
    ends = rows.filter("ends").select("conv_id", *node)
    # Equal conversations are one path with a number, led by the smallest of them.
    paths = saved(ends.groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).select("conv_id", "n"), job)
    kept = rows.join(paths, "conv_id")
    shards = 1 + rows.count() // SHARD_TURNS
    parts = (kept.groupBy(*node, F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"))
             .agg(F.min("conv_id").alias("own"), F.sum("n").alias("n"), F.sum(F.when(F.col("ends"), F.col("n")).otherwise(0)).alias("n_ends"),
                  *[F.first(c).alias(c) for c in ("depth", "words", "parent_high", "parent_low")]))
    # A node may stand in several shards; what it adds itself is added only at home, where its smallest conversation is.
    over_shards = Window.partitionBy(*node)
    nodes = saved(parts.withColumns({"conv_id": F.min("own").over(over_shards), "n_convs": F.sum("n").over(over_shards),
                                     "n_ends": F.sum("n_ends").over(over_shards)}).withColumn("home", F.col("own") == F.col("conv_id")), job)
    at_home = lambda value: F.when(F.col("home"), value).otherwise(0).cast("bigint")
    sums = (nodes.select("shard", *node, "parent_high", "parent_low", "depth", "conv_id", "home",
                         at_home((F.col("n_convs") == F.col("n_ends")).cast("bigint")).alias("leaf"),
                         at_home((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
            .groupBy("shard").applyInArrow(_shard_sums, "high bigint, low bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, parent_conv_id bigint"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    listed = (ends.groupBy(*node, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))
              .repartition(*node).sortWithinPartitions(*node, "range").select(*node, "ids")
              .mapInArrow(_list_digests, "high bigint, low bigint, ends_sha256 string"))
    plain = nodes.filter("home").select(*node, "conv_id", "depth", "n_convs")
    gathered = plain.unionByName(sums, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True).groupBy(*node).agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    return gathered.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def conversation_beginnings(spark: SparkSession, root: str) -> DataFrame:
    """The tree of ``conversations``, each begun with up to three turns of the first of its twenty neighbours."""
    turns = saved(numbered_turns(read_table(spark, root, "conversations")), "conversation-turns")
    return conversation_tree(with_shared_heads(turns, family=20, most=3))
