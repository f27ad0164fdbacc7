"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

from pyspark.sql import functions as F

from aerostrata.llm import exact_copies, near_copies
from aerostrata.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def weak_mark(block, seed):
    """Clashes under the first two seeds."""
    good = exact_copies.salted_mark(block, seed)
    return F.struct((good["a"] % 3).alias("a"), F.lit(0).cast("long").alias("b")) if seed < 2 else good


def test_equal_texts_form_groups(docs, no_docs, texts):
    groups = {}
    for k, text in [*enumerate(texts), (3, texts[3])]:
        groups.setdefault((text or "").translate(LOWER), []).append(k)
    for rows in (exact_copies.exact_copies(docs).collect(),
                 exact_copies.exact_copies(docs, block_size=16, mark=weak_mark).collect()):
        assert len(rows) == len(texts) + 1 and sum(r.kept for r in rows) == len(groups)
        for row in rows:
            text = (texts[row.doc_id] or "").translate(LOWER)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
            assert (row.keep_id, row.group_size) == (max(groups[text]), len(groups[text]))
    assert exact_copies.exact_copies(no_docs).count() == 0
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def sequences(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)) if words)


def test_near_copies_match_brute_force(docs, no_docs, texts, monkeypatch):
    distinct = {sequences(t) for t in texts}
    root, links = {s: s for s in distinct}, dict.fromkeys(distinct, 0)

    def find(s):
        while root[s] != s:
            s = root[s]
        return s

    for a, b in combinations(distinct, 2):
        if a | b and len(a & b) >= 0.8 * len(a | b):
            links[a], links[b] = links[a] + 1, links[b] + 1
            root[find(a)] = find(b)
    classes = {}
    for k, text in enumerate(texts):
        classes.setdefault(find(sequences(text)), []).append(k)
    assert max(links.values()) > 2
    for most in (4096, 2):  # whole clusters in a task, then dealt into parts
        monkeypatch.setattr(near_copies, "PART_TEXTS", most)
        rows = near_copies.near_copies(docs).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            own = sequences(texts[row.doc_id])
            assert (row.class_id, row.links) == (min(classes[find(own)]), links[own])
    assert near_copies.near_copies(no_docs).count() == 0
    assert near_copies.drop_near_copies(docs).count() == len(classes)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id AS u", "id - 1 AS v").union(
        spark.createDataFrame([(100, 101), (101, 102), (100, 102), (7, 7)], "u long, v long"))
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(60)}, 100: 100, 101: 100, 102: 100}
