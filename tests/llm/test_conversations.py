"""Shared starts of conversations, against a dictionary of all of them. All turns
are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from aerostrata.llm import conversation_trie
from aerostrata.llm.conversation_trie import shared_prefixes
from aerostrata.llm.z_fast_trie import ZFastTrie, two_fattest

SCHEMA = "conv_id long, turn long, role string, text string, n long"


def expected(conversations: dict[int, list[tuple[str, str]]]):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for start, convs in members.items():
        below = [other for other in members if other[:len(start)] == start]
        children = [other for other in below if len(other) == len(start) + 1]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(start))
        out.add((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), len(children),
                 sum(all(len(more) <= len(other) or more[:len(other)] != other for more in below) for other in below),
                 sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1]))
                     for other in below if other),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(4)
    say = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "a b", "c d e", "f \x1f g\n"]))
    out = {k: [say() for _ in range(draw.randint(0, 5))] for k in range(60)}
    out |= {100 + k: [("user", "hi there")] * k for k in range(30)}  # each one starts like the next
    out |= {5000 * k: [("user", "same"), ("user", "same again")] for k in range(1, 9)}
    out[-3] = [("user", "a b")]
    return out


@pytest.mark.parametrize("shard_turns", [1 << 18, 7])
def test_prefixes_are_those_of_a_plain_count(spark, conversations, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rows = [(conv, None if k == 0 else k, role or None, text or None, 1)
            for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = shared_prefixes(spark.createDataFrame(rows + [(None, 1, "user", "lost", 1)], SCHEMA).repartition(5), ids)
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a", 1)] * 2 + [(2, 0, "user", "a", 1)], SCHEMA)
    assert {tuple(row)[:6] for row in shared_prefixes(rows).collect()} == {
        (1, 0, None, 2, 1, 1), (1, 1, 1, 2, 1, 1), (1, 2, 1, 1, 0, 1)}
    assert shared_prefixes(rows.where("false")).count() == 0


def test_trie_locates_the_deepest_node():
    draw = random.Random(6)
    for low, high in ((0, 1), (3, 4), (4, 7), (5, 16), (8, 11)):
        assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda k: k & -k)
    trie, known = ZFastTrie(), set()
    for _ in range(400):
        word = "".join(draw.choice("ab") for _ in range(draw.randint(0, 12)))
        trie.insert([([word[:k + 1] for k in range(len(word))], word)])
        known.add(word)
    nodes, stack = {}, [trie.root]
    while stack:
        node = stack.pop()
        nodes[node.keys[node.depth - 1] if node.depth else ""] = node
        stack += node.children.values()
    assert known <= set(nodes)
    for _ in range(300):
        word = "".join(draw.choice("abc") for _ in range(draw.randint(0, 14)))
        deepest = max((name for name in nodes if word.startswith(name)), key=len)
        assert trie.locate([word[:k + 1] for k in range(len(word))]) is nodes[deepest]
