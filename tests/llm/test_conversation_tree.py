"""The tree of conversation beginnings against one built from nested prefixes."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from ragloom.llm import conversation_tree
from tests.llm.rows import store

TURNS = "conv_id bigint, turn bigint, role string, text string, words string, place int"


def plain_tree(rows):
    own = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    built = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 4
        built[conv] = own.get(conv - int(math.fmod(conv, 20)), [])[:h] + turns[h:]
    nodes = {}
    for conv, turns in built.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        kids = [below(c) for c in children.get(node, [])]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(k[0] for k in kids) or 1, sum(k[1] for k in kids) + (len(nodes[node]) - 1) * words

    return sorted((min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs), len(children.get(node, [])), *below(node),
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(built[c]) == len(node)).encode()).hexdigest())
                  for node, convs in nodes.items())


def made_up_turns():
    """Chat turns invented for the test: shared starts, copies, gaps, nulls and a long conversation."""
    draw, rows = random.Random(4), []
    for conv in [*range(0, 130), *range(1000, 1200), 4001, 4022, 10 ** 12 + 7, -5]:
        turns = draw.choice([1, 1, 2, 4, 7]) if conv < 1000 else 3
        for turn in range(turns):
            text = draw.choice(["Hi", "yes  ok", "a b", "", None]) if conv < 1000 else f"same {turn}"
            rows.append((conv, turn + 5 if turn or conv % 3 else None, draw.choice(["user", None]) if conv < 1000 else "user", text))
    return rows + [(77_777, k, "user", "on") for k in range(500)]


def found(spark, folder, rows):
    full = [(*r, "kept", 3) for r in rows] + [(None, 0, "user", "no conversation", None, None)]
    root = store(spark, folder, conversations=spark.createDataFrame(full, TURNS))
    return sorted((tuple(r) for r in conversation_tree.conversation_beginnings(spark, root).collect()), key=lambda r: (r[0], r[1]))


def test_tree_matches_nested_prefixes(spark, tmp_path, monkeypatch):
    rows = made_up_turns()
    assert found(spark, tmp_path / "one", rows) == plain_tree(rows)
    monkeypatch.setattr(conversation_tree, "SHARD_TURNS", 100)
    monkeypatch.setattr(conversation_tree, "ID_RANGE", 8)
    assert found(spark, tmp_path / "many", rows) == plain_tree(rows)


def test_empty_table_and_conversations_left_without_turns(spark, tmp_path):
    assert found(spark, tmp_path / "none", []) == []
    alone = next(c for c in range(1, 20) if zlib.crc32(str(c).encode()) % 4 == 3)
    assert found(spark, tmp_path / "short", [(alone, 0, "user", "hello")]) == plain_tree([(alone, 0, "user", "hello")])


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, (5000, 2)).astype(np.uint64)
    keys[:100, 0] = 7
    table = conversation_tree.SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000]).tolist()) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
