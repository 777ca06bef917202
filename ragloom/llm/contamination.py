"""Benchmark passages inside documents.

Every benchmark item is cut into windows of a size that suits its length, and each window gets a SimHash fingerprint of
its five-word shingles. The same fingerprint is slid over every position of every document. Fingerprints within three
bits of each other agree in one of four 16-bit blocks, so four tables of block values find all pairs within the radius.
Each pair aligns an item with a place in the document, around which stretches of every length are then compared exactly.

No item at a similarity of 0.8 or more is missed: that many equal shingles leave at most one place with changed, added or
missing words for every 40 shingles, such a place touches at most two windows, changes at either end touch one more each,
and an item has more windows than that. An untouched window has the same fingerprint in both texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ragloom.llm.words import spaced, words_of
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

SHINGLE_WORDS = 5
RADIUS = 3
#: Shingles in a window, by the least number of shingles of the items that use it.
WINDOWS = {1: 1, 4: 4, 24: 8, 128: 16}
#: Benchmark characters that are searched, and so broadcast, at once; a larger benchmark takes several passes.
BLOCK_CHARS = 16_000_000
#: Document shingles fingerprinted at once.
SLAB = 1 << 16


#: Bytes of text whose words are hashed at once; a piece ends between words.
PIECE = 1 << 20
POWERS = np.cumprod(np.full(1 << 12, 0x5851F42D4C957F2D, np.uint64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start of each word of a ``spaced`` text and its 64-bit hash, a polynomial in its bytes."""
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(text):
        if (end := at + PIECE) < len(text):
            end = next((e for e in (text.rfind(b" ", at + 1, end), text.find(b" ", end)) if e > 0), len(text))
        codes = np.frombuffer(text[at:end], np.uint8) - np.uint8(0x20)
        first = np.flatnonzero((codes != 0) & np.concatenate([[True], codes[:-1] == 0]))
        if len(first):
            within = np.arange(first[0], len(codes)) - np.repeat(first, np.diff(first, append=len(codes)))
            terms = codes[first[0]:] * POWERS[within % len(POWERS)]
            sums = np.add.reduceat(terms, first - first[0])
            starts.append(first + at)
            hashes.append(mixed(sums))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of the shingle that begins at each word, from the words' hashes."""
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = hashes * POWERS[0] + words[k:k + count]
    return mixed(hashes)


def window_fingerprints(hashes: np.ndarray, sizes: set[int]) -> dict[int, np.ndarray]:
    """The SimHash of every run of ``size`` shingles, by size (powers of two), from the shingles' 64-bit hashes.

    Ones are counted for all 64 bits at once: ``counts[k]`` holds bit ``k`` of 64 counters. Adding the counters of two
    neighbouring windows gives those of a window twice as long. A bit is set where at least half of the shingles set it.
    """
    counts, size, found = [hashes], 1, {1: hashes}
    while size < max(sizes, default=1) and len(counts[0]) > size:
        carry, doubled = np.zeros(len(counts[0]) - size, np.uint64), []
        for plane in counts:
            a, b = plane[:-size], plane[size:]
            either = a ^ b
            doubled.append(either ^ carry)
            carry = (a & b) | (either & carry)
        counts, size = [*doubled, carry], 2 * size
        found[size] = counts[-1] | counts[-2]
    return {size: prints for size, prints in found.items() if size in sizes}


@dataclass
class BenchmarkIndex:
    """Items by number, and per window size the fingerprints with the tables of their 16-bit blocks."""

    ids: list[int]
    texts: list[bytes]
    #: size -> fingerprints, item numbers, offsets in the item, and for each block the order and borders by value
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]


def shingle_counts(words: list[bytes]) -> Counter:
    return Counter(zip(*(words[k:] for k in range(SHINGLE_WORDS))))


def build_index(items: list[tuple[int, str]]) -> BenchmarkIndex:
    ids, texts, found = [], [], {}
    for item_id, text in items:
        words = words_of(text.encode())
        if (count := len(words) - SHINGLE_WORDS + 1) < 1:
            continue
        size = WINDOWS[max(least for least in WINDOWS if least <= count)]
        prints = window_fingerprints(shingle_hashes(word_hashes(b" ".join(words))[1]), {size})[size]
        for offset in sorted({*range(0, count - size + 1, size), count - size}):
            found.setdefault(size, []).append((prints[offset], len(ids), offset))
        ids.append(item_id)
        texts.append(text.encode())
    windows = {}
    for size, rows in found.items():
        prints, numbers, offsets = (np.array(column) for column in zip(*rows))
        blocks = []
        for shift in range(0, 64, 16):
            values = (prints >> np.uint64(shift)).astype(np.uint16)
            order = np.argsort(values, kind="stable")
            blocks.append((order, np.searchsorted(values[order], np.arange((1 << 16) + 1))))
        windows[size] = prints, numbers, offsets, blocks
    return BenchmarkIndex(ids, texts, windows)


def close_windows(index: BenchmarkIndex, size: int, prints: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(position, item number, offset in the item)`` of all window pairs within ``RADIUS`` bits."""
    known, numbers, offsets, blocks = index.windows[size]
    for block, (order, borders) in enumerate(blocks):
        values = (prints >> np.uint64(16 * block)).astype(np.uint16)
        first = borders[values]
        many = borders[values.astype(np.int64) + 1] - first
        places = np.flatnonzero(many)
        many = many[places]
        at = np.repeat(places, many)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
        window = order[first[at] + nth]
        near = np.bitwise_count(prints[at] ^ known[window]) <= RADIUS
        yield from zip(at[near].tolist(), numbers[window[near]].tolist(), offsets[window[near]].tolist())


def best_stretch(item: Counter, words: list[bytes], first: int, least: float) -> tuple[float, int]:
    """The highest similarity to an item of any stretch that begins about ``first``, with the negative first word.

    A stretch with a similarity of ``least`` has at most ``1 / least`` times the item's shingles. The best one begins and
    ends with shingles of the item, since others only lower it. So it never begins right after a shingle that would count
    as well, which leaves one beginning for each place with changed words.
    """
    total, best = item.total(), (0.0, 0)
    longest = int(total / least)
    about = longest - total + 1
    start = max(0, first - about)
    shingles = list(zip(*(words[start + k:max(0, first + about + longest) + k] for k in range(SHINGLE_WORDS))))
    held = Counter(shingles)
    if (item & held).total() < least * total:
        return best
    for begin in range(min(len(shingles), max(0, first + about + 1 - start))):
        if shingles[begin] not in item or begin and held[shingles[begin - 1]] <= item[shingles[begin - 1]]:
            continue
        left, common = dict(item), 0
        for size, shingle in enumerate(shingles[begin:begin + longest], 1):
            if left.get(shingle):
                left[shingle] -= 1
                common += 1
                best = max(best, (common / (total + size - common), -start - begin))
        if best[0] == 1:
            break
    return best


def find_items(index: BenchmarkIndex, texts: list[bytes], least: float) -> list[list[dict]]:
    """For each text the items found in it, each once with its best stretch."""
    best: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
    starts, hashes = word_hashes(b" ".join(map(spaced, texts)))
    hashes = shingle_hashes(hashes)
    borders = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    longest = max(index.windows, default=1)
    words: dict[int, list[bytes]] = {}
    known: dict[int, Counter] = {}
    tried = set()
    for start in range(0, len(hashes), SLAB):
        slab = hashes[start:start + SLAB + longest - 1]
        for size, prints in window_fingerprints(slab, set(index.windows)).items():
            for at, item, offset in close_windows(index, size, prints[:SLAB]):
                row = int(np.searchsorted(borders, start + at, side="right")) - 1
                first = start + at - offset - int(borders[row])
                if start + at + size + SHINGLE_WORDS - 1 > borders[row + 1] or (row, item, first) in tried:
                    continue
                tried.add((row, item, first))
                if row not in words:
                    words[row] = words_of(texts[row])
                if item not in known:
                    known[item] = shingle_counts(words_of(index.texts[item]))
                found = best_stretch(known[item], words[row], first, least)
                if found[0] >= least:
                    best[row][item] = max(best[row].get(item, (0.0, 0)), found)
    return [[{"item_id": index.ids[item], "similarity": score, "first_word": -first}
             for item, (score, first) in sorted(found.items())] for found in best]


FOUND = "array<struct<item_id: bigint, similarity: double, first_word: bigint>>"


def _searcher(shared: Broadcast, least: float):
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for first in range(0, len(texts), 128):
            rows += find_items(shared.value, [t.as_py() or b"" for t in texts[first:first + 128]], least)
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())])))

    return search


def benchmark_items_in(spark: SparkSession, text: Column, benchmark: DataFrame, least: float = 0.8) -> Column:
    """The items of ``benchmark`` (``item_id, text``) that stand in each whole text: ``[{item_id, similarity, first_word}]``.

    Case and ASCII signs don't count. An item stands in a text where any stretch, of whatever length, has a weighted
    similarity of five-word shingles of at least ``least``: each shingle weighs as often as it occurs. Items of fewer than five words, or without a text or an
    id, are never found. A null or short text holds none.
    """
    ship_package(spark)
    items = benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        shared = spark.sparkContext.broadcast(build_index([tuple(row) for row in own.collect()]))
        # Called non-deterministic so that a filter on the result doesn't make Spark search twice.
        found.append(F.arrow_udf(_searcher(shared, least), FOUND).asNondeterministic()(text.cast("binary")))
    return F.concat(*found)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair: ``doc_id, item_id, similarity, first_word``."""
    found = benchmark_items_in(spark, F.col("text"), read_table(spark, root, "benchmark"))
    docs = read_table(spark, root, "documents").select("doc_id", found.alias("found"))
    return docs.select("doc_id", F.inline("found"))
