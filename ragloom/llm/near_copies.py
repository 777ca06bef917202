"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

Fingerprints that differ in at most ``r`` bits agree in at least one of ``r + 1`` blocks of bits. Distinct fingerprints
are therefore dealt into shards by block and value, and each shard builds one BK-tree: a child hangs at its Hamming
distance from its parent, and a search follows only edges within the radius of the distance just measured. A shard
yields a spanning forest of its links, never all pairs, and connected components join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ragloom.llm.components import component_labels
from ragloom.llm.tables import saved
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: Shingles whose hashes are counted at once, so that memory doesn't follow the length of a text.
PIECE = 1 << 16
#: Fingerprints in one tree; a larger shard gets several trees, which all its fingerprints search.
TREE_SIZE = 2048


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed integer; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space. A text of fewer words is one shingle. Each shingle
    counts as often as it occurs, and a bit is set where more than half of the shingles' XXH64 hashes set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends, digest = ends[size - 1:].tolist(), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), PIECE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of each whole text; a null text is an empty one."""
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(hashed, "bigint")(text.cast("binary"))


class BKTree:
    """Fingerprints arranged by Hamming distance; a node is ``[fingerprint, id, {distance: node}]``."""

    def __init__(self):
        self.root = None

    def add(self, fingerprint: int, node_id: int) -> None:
        new = [fingerprint, node_id, {}]
        if self.root is None:
            self.root = new
            return
        node = self.root
        while (child := node[2].setdefault((node[0] ^ fingerprint).bit_count(), new)) is not new:
            node = child

    def within(self, fingerprint: int, radius: int) -> list[int]:
        """The ids of all members at most ``radius`` bits away."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            value, node_id, children = open_nodes.pop()
            distance = (value ^ fingerprint).bit_count()
            if distance <= radius:
                found.append(node_id)
            if children:
                open_nodes += [c for d, c in children.items() if distance - radius <= d <= distance + radius]
        return found


def _link_shards(radius: int):
    """Link the fingerprints of each shard; its rows come together, those that the tree holds first."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, parents = None, BKTree(), {}

        def top(node: int) -> int:
            while (above := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[above]
            return node

        for batch in batches:
            links = []
            for *key, probe, value, node_id in zip(*(c.to_pylist() for c in batch.columns)):
                if key != shard:
                    shard, tree, parents = key, BKTree(), {}
                value &= (1 << 64) - 1
                for other in tree.within(value, radius):
                    if (a := top(node_id)) != (b := top(other)):
                        parents[a] = b
                        links.append((node_id, other))
                if not probe:
                    tree.add(value, node_id)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return link


def fingerprint_links(distinct: DataFrame, radius: int, job: str) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has columns ``fingerprint`` and ``node`` (long, no repeats). With more fingerprints, shards are keyed by
    more than one agreeing block, so that they stay small; the links' components are the same.
    """
    rows = distinct.count()
    # Of radius + k blocks at least k agree, so each fingerprint goes to every choice of k blocks.
    agreeing = 1 if rows < 4_000_000 else 2
    blocks = radius + agreeing
    borders = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(borders, borders[1:])]
    chosen = masks if agreeing == 1 else [x | y for k, x in enumerate(masks) for y in masks[:k]]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    shards = distinct.select("fingerprint", "node", F.posexplode(
        F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("block", "value"))
    large = saved(shards.groupBy("block", "value").count().filter(F.col("count") > TREE_SIZE), job)
    trees = F.ceil(F.coalesce("count", F.lit(1)) / TREE_SIZE).cast("int")
    dealt = (shards.join(large, ["block", "value"], "left")
             .select("block", "value", "fingerprint", "node", trees.alias("trees"))
             .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
             .withColumn("probe", F.pmod(F.xxhash64("node"), "trees") != F.col("tree"))
             .select("block", "value", "tree", "probe", "fingerprint", "node")
             .repartition("block", "value", "tree").sortWithinPartitions("block", "value", "tree", "probe"))
    return dealt.mapInArrow(_link_shards(radius), "a bigint, b bigint")


def near_copy_components(docs: DataFrame, shingle_words: int, radius: int, job: str = "near-copies", also: Sequence[str] = ()) -> DataFrame:
    """The fingerprint and component of each document: ``doc_id, fingerprint, component_id``.

    Documents are linked where their fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document's own included. Empty and null texts share the fingerprint 0. Repeated
    rows stay repeated. A document without an id gets the component of its fingerprint but never names one; texts that share
    an id get the components of their own fingerprints. Columns named by ``also`` are passed through.
    """
    ship_package(docs.sparkSession)
    prints = saved(docs.select("doc_id", *also, fingerprint(F.col("text"), shingle_words).alias("fingerprint")), job)
    distinct = saved(prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("least")), job)
    links = fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), radius, job)
    labels = component_labels(links, job).withColumnRenamed("node", "fingerprint")
    grouped = saved(distinct.join(labels, "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), job)
    named = saved(grouped.join(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fingerprint", "component_id"), job)
    return prints.join(named, "fingerprint", "left").select("doc_id", *also, "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among ``documents``: four-word shingles, at most four differing bits."""
    found = near_copy_components(read_table(spark, root, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
