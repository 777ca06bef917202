"""Ranked word search: an inverted index in compressed blocks, searched by Block-Max MaxScore.

Documents are indexed where they are read, so no text is shuffled: each task packs its documents into shards of bounded
size. A posting list is cut into blocks, and each block keeps the highest count of the word in it. Documents are numbered by
their length, so that those of a block are about equally long and its bound is tight.

A search opens the lists of an item in order of what they can add at most. Once the lists left can't lift a new document
into the result, they only add to documents already found, and only blocks whose maximum could matter are decompressed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ragloom.llm.tables import saved
from ragloom.llm.words import spaced
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: Postings and documents at which a shard is full.
SHARD_POSTINGS = 2_000_000
SHARD_DOCS = 1 << 16
BLOCK = 128
#: Items searched together.
ITEMS = 4096
#: Bytes of a text whose words are counted at once.
PIECE = 1 << 20

INDEX = ("shard bigint, term string, n_docs bigint, firsts array<int>, tops array<int>, blocks array<binary>, "
         "doc_ids array<bigint>, lengths array<bigint>")


def word_counts(text: bytes | None) -> Counter:
    """How often each word occurs in a whole text."""
    counts, text, start = Counter(), spaced(text or b""), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits, lowest first, the last of each number without the top bit; and the end of each."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        sizes += values >> bits > 0
    ends = np.cumsum(sizes)
    data = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for step in range(sizes.max(initial=0)):
        rows = np.flatnonzero(sizes > step)
        data[ends[rows] - sizes[rows] + step] = values[rows] >> 7 * step & 127 | (sizes[rows] > step + 1) << 7
    return data, ends


def unpacked(data: bytes) -> np.ndarray:
    """The numbers behind :func:`packed` bytes."""
    parts = np.frombuffer(data, np.uint8).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(parts < 128)[:-1] + 1])
    places = np.arange(len(parts)) - np.repeat(starts, np.diff(np.append(starts, len(parts))))
    return np.add.reduceat((parts & 127) << 7 * places, starts)


class _Shard:
    """Documents on their way into one shard of the index."""

    def __init__(self):
        self.vocabulary, self.terms, self.counts, self.ids, self.lengths, self.postings = {}, [], [], [], [], 0

    def add(self, doc_id: int, counts: Counter) -> None:
        number = self.vocabulary.setdefault
        self.terms.append(np.array([number(term, len(self.vocabulary)) for term in counts], np.int32))
        self.counts.append(np.fromiter(counts.values(), np.int32, len(counts)))
        self.ids.append(doc_id)
        self.lengths.append(counts.total())
        self.postings += len(counts)

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """One row of documents, then one row for each word."""
        lengths, ids = np.array(self.lengths), np.array(self.ids)
        order = np.lexsort((ids, lengths))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        docs = np.repeat(place, [len(t) for t in self.terms])
        terms, counts = np.concatenate(self.terms), np.concatenate(self.counts)
        by_term = np.argsort(terms.astype(np.int64) << 32 | docs)
        terms, docs, counts = terms[by_term], docs[by_term], counts[by_term]
        # A list begins with each new term, and a block with each list and every BLOCK postings of it.
        lists = np.flatnonzero(np.diff(terms, prepend=-1))
        within = np.arange(len(terms)) - np.repeat(lists, np.diff(np.append(lists, len(terms))))
        starts = np.flatnonzero(within % BLOCK == 0)
        gaps = np.diff(docs, prepend=0)
        gaps[starts] = 0
        data, ends = packed(np.stack([gaps, counts], axis=1).ravel())
        borders = np.append(0, ends[np.append(starts[1:], len(terms)) * 2 - 1])
        blocks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data)])
        offsets = pa.array(np.searchsorted(starts, np.append(lists, len(terms))), pa.int32())
        arrays = {
            "term": pa.array([t.decode() for t in self.vocabulary], pa.string()),
            "n_docs": pa.array(np.diff(np.append(lists, len(terms)))),
            "firsts": pa.ListArray.from_arrays(offsets, pa.array(docs[starts], pa.int32())),
            "tops": pa.ListArray.from_arrays(offsets, pa.array(np.maximum.reduceat(counts, starts), pa.int32())),
            "blocks": pa.ListArray.from_arrays(offsets, blocks),
        }
        about = {"n_docs": pa.array([len(ids)]), "doc_ids": pa.array([ids[order]], pa.list_(pa.int64())),
                 "lengths": pa.array([lengths[order]], pa.list_(pa.int64()))}
        kinds = {"shard": pa.int64(), "term": pa.string(), "n_docs": pa.int64(), "firsts": pa.list_(pa.int32()),
                 "tops": pa.list_(pa.int32()), "blocks": pa.list_(pa.binary()), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}
        for part, size in ((about, 1), (arrays, len(lists))):
            part["shard"] = pa.array(np.full(size, shard))
            yield pa.RecordBatch.from_arrays([part.get(name, pa.nulls(size, kind)) for name, kind in kinds.items()], names=list(kinds))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, first = _Shard(), None
    for batch in batches:
        for place, doc_id, text in zip(*batch.columns):
            first = place.as_py() if first is None else first
            if counts := word_counts(text.as_py()):
                shard.add(doc_id.as_py(), counts)
            if shard.postings >= SHARD_POSTINGS or len(shard.ids) >= SHARD_DOCS:
                yield from shard.rows(first)
                shard, first = _Shard(), None
    if shard.ids:
        yield from shard.rows(first)


def word_index(docs: DataFrame, job: str = "word-index") -> DataFrame:
    """The inverted index of the columns ``doc_id`` and ``text``, written below the checkpoint folder.

    Words are runs of digits, letters and characters beyond ASCII, with ASCII letters lower-cased. Documents without a word
    or an id aren't indexed; rows that repeat an id are documents of their own. Each shard has one row with ``doc_ids`` and
    ``lengths`` (in words) by document number, and one row for each ``term`` with the ``blocks`` of its postings.
    """
    ship_package(docs.sparkSession)
    rows = docs.filter("doc_id IS NOT NULL").select(F.monotonically_increasing_id(), F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return saved(rows.mapInArrow(_index, INDEX), job)


def words(text: Column) -> Column:
    """The distinct words of a text, as the index has them."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0)))


def _gain(weight: int, counts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return weight * (1_000_000_000 * counts // (1000 * counts + 20 * marks))


class _Postings:
    """A word's list in one shard, decompressed as far as it was needed."""

    def __init__(self, weight: int, firsts: list[int], tops: list[int], blocks: list[bytes], marks: np.ndarray):
        self.weight, self.blocks, self.marks = weight, blocks, marks
        self.firsts = np.array(firsts)
        self.bounds = _gain(weight, np.array(tops), marks[self.firsts])  # the first document of a block is its shortest
        self.bound = int(self.bounds.max())
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.whole = None

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the word adds to their scores."""
        if number not in self.read:
            gaps, counts = unpacked(self.blocks[number]).reshape(-1, 2).T
            docs = self.firsts[number] + np.cumsum(gaps)
            self.read[number] = docs, _gain(self.weight, counts, self.marks[docs])
        return self.read[number]

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = tuple(map(np.concatenate, zip(*map(self.block, range(len(self.blocks))))))
        return self.whole


def _least_of_best(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, below which no document can enter the result."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 1


def best_documents(lists: list[_Postings], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of all documents of a shard that may be among its ``k`` best, ties included."""
    lists = sorted(lists, key=lambda own: -own.bound)
    rest = np.cumsum([0] + [own.bound for own in reversed(lists)])[::-1].tolist()  # what lists from each place on can add
    scores, least, place = np.zeros(size, np.int64), 1, 0
    while place < len(lists) and rest[place] >= least:
        docs, gains = lists[place].all()
        scores[docs] += gains
        place += 1
        if place < len(lists):
            least = max(least, _least_of_best(scores, k))
    found = np.flatnonzero(scores)
    scores = scores[found]
    for place in range(place, len(lists)):
        own = lists[place]
        block = np.searchsorted(own.firsts, found, side="right") - 1
        possible = scores + rest[place + 1] + np.where(block < 0, 0, own.bounds[block])
        found, scores, block = found[possible >= least], scores[possible >= least], block[possible >= least]
        for number in np.unique(block[block >= 0]).tolist():
            docs, gains = own.block(number)
            rows = np.flatnonzero(block == number)
            at = np.minimum(np.searchsorted(docs, found[rows]), len(docs) - 1)
            scores[rows] += np.where(docs[at] == found[rows], gains[at], 0)
        least = max(least, _least_of_best(scores, k))
    kept = (scores >= max(least, _least_of_best(scores, k))) & (scores > 0)
    return found[kept], scores[kept]


def ranked_documents(items: DataFrame, index: DataFrame, k: int, job: str = "ranked-search") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    ``items`` has columns ``item_id`` and ``text``. Rows that repeat an ``item_id`` are one item with the words of all its
    texts; rows without an id or words take no part. Ties go to smaller ``doc_id``.

    A word counts the more, the fewer documents hold it, and the more often it stands in a document for the document's length
    (BM25 in whole numbers). Only the lists of the items' words are read; each shard meets the items in groups of bounded
    size and hands on at most the ``k`` best of each.
    """
    about = index.filter("term IS NULL")
    total = about.select(F.sum("n_docs").alias("docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("words")).first()
    n_docs, n_words = total["docs"] or 0, total["words"] or 1
    asked = saved(items.filter("item_id IS NOT NULL").select("item_id", F.explode(words(F.col("text"))).alias("term")).distinct(), job)
    groups = 1 + asked.select("item_id").distinct().count() // ITEMS
    wanted = (asked.groupBy("term", F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("group"))
              .agg(F.collect_list("item_id").alias("items")))
    lists = index.join(asked.select("term").distinct(), "term", "left_semi")
    weights = lists.groupBy("term").agg(F.sum("n_docs").alias("df")).select(
        "term", F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight"))
    opened = (lists.join(saved(wanted.join(weights, "term"), job), "term")
              .select("group", "shard", "items", "weight", "firsts", "tops", "blocks", "doc_ids", "lengths"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))).alias("group")
    documents = about.select(every, "shard", F.lit(None).cast("array<bigint>").alias("items"), F.lit(None).cast("bigint").alias("weight"),
                             "firsts", "tops", "blocks", "doc_ids", "lengths")

    def search(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        shard = next(r for r in rows if r["doc_ids"] is not None)
        marks = 50 + 50 * np.array(shard["lengths"]) * n_docs // n_words
        by_item: dict[int, list[_Postings]] = {}
        for row in rows:
            if row["items"]:
                postings = _Postings(row["weight"], row["firsts"], row["tops"], row["blocks"], marks)
                for item in row["items"]:
                    by_item.setdefault(item, []).append(postings)
        ids, out = np.array(shard["doc_ids"]), []
        for item, own in by_item.items():
            docs, scores = best_documents(own, len(ids), k)
            best = np.lexsort((ids[docs], -scores))[:k]
            out.append((np.full(len(best), item), ids[docs[best]], scores[best]))
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("item_id", "doc_id", "score"), columns)))

    found = opened.unionByName(documents).groupBy("group", "shard").applyInArrow(search, "item_id bigint, doc_id bigint, score bigint")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each item of ``benchmark`` best by its words."""
    return ranked_documents(read_table(spark, root, "benchmark"), word_index(read_table(spark, root, "documents")), k=50)
