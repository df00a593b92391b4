"""The tree of shared conversation beginnings, against one built in memory.

All chat turns are made up for these tests.
"""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidepool.llm import prefix_tree as module
from tidepool.llm.prefix_tree import conversation_paths, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, path string, words string"


def in_memory(rows, turnless=()):
    talks = defaultdict(list, {c: [] for c in turnless})
    for conv_id, turn, role, text in rows:
        talks[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        count = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * count
        ends = ",".join(str(c) for c in sorted(members[node]) if talks[c] == node)
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                      leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda row: row[:2])


def tree(paths):
    return sorted(map(tuple, prefix_tree(paths).collect()), key=lambda row: row[:2])


@pytest.mark.parametrize("chunk", [1 << 20, 64])
def test_same_tree_as_in_memory(spark, monkeypatch, chunk):
    monkeypatch.setattr(module, "CHUNK", chunk)
    r = random.Random(2)
    rows = []
    for c in range(-5, 400):
        size = r.choice([1, 2, 3, 5, 8])
        rows += [(c, k, "user" if k % 2 else None, r.choice(["hello  there", "tell me\tmore", None, "été"])) for k in range(size)]
    # A third of all conversations are the same one, and one is very long.
    rows += [(1000 + c, k, "user", f"turn {k}") for c in range(200) for k in range(3)]
    rows += [(5000, k, "user", "again") for k in range(300)] + [(5001, k, "user", "again") for k in range(301)]
    rows += [(6000, None, "user", "first"), (6000, 1, "user", "second"), (6000, 1, "assistant", "before second"), (6000, 1, "user", "second")]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS)
    assert tree(conversation_paths(turns)) == in_memory(rows)


def test_conversations_without_turns(spark):
    paths = conversation_paths(spark.createDataFrame([(3, 0, "user", "hi", "", "")], TURNS))
    empty = spark.createDataFrame([(2, bytearray(), []), (9, bytearray(), [])], paths.schema)
    assert tree(paths.union(empty)) == in_memory([(3, 0, "user", "hi")], [2, 9])
    assert tree(empty) == in_memory([], [2, 9])
    assert tree(empty.limit(0)) == []
