"""The conversation trie against prefixes held in memory, on conversations made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from farebox.llm import conversation_trie as trie

TURNS = "conv_id long, turn int, role string, text string, key string, depth int"


def expected(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * words
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(members[path]), len(path), parent, len(members[path]), len(children[path]), leaves[path], saved[path], digest))
    return rows


def rows_of(conversations):
    return [(c, i, role or None, text or None, "clash", i) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(2)
    made = {0: (), 7: (("user", "only one"),), 8: (("", ""),), 9: (("user", ""), ("", "no role"))}
    for c in range(10, 1500):
        turns = [(("user", "assistant")[i % 2], " ".join(r.choice(["a", "bb", "c\td"]) for _ in range(r.randrange(3)))) for i in range(r.randrange(6))]
        # A first turn that most share, and a conversation that many repeat.
        made[c] = tuple([("system", "be kind")] + turns) if r.random() < 0.7 else (("user", "same"), ("assistant", "old story"))
    made[2000] = tuple(("user", f"turn {i}") for i in range(600))
    made[2001] = made[2000][:300] + (("user", "other"),)
    return made


@pytest.mark.parametrize("part,neighbours", [(trie.PART, trie.NEIGHBOURS), (5, 2)])
def test_equals_prefixes_in_memory(spark, conversations, monkeypatch, part, neighbours):
    # Small parts and groups leave open nodes over several rounds.
    monkeypatch.setattr(trie, "PART", part)
    monkeypatch.setattr(trie, "NEIGHBOURS", neighbours)
    turns = spark.createDataFrame(rows_of(conversations), TURNS).repartition(6)
    found = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "b", None, 0), (1, 0, "user", "a", None, 0), (2, 5, "user", "b", None, 0), (2, 6, "user", "a", None, 0), (2, 6, "user", "a", None, 0), (None, 1, "user", "lost", None, 0)]
    found = {(row.conv_id, row.depth, row.n_convs) for row in trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()}
    # Nulls come first, a repeated row is one more turn, and a row without id is left out.
    assert found == {(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1)}
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
