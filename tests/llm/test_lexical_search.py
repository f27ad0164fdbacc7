"""Ranked search, against scores worked out for every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from aerostrata.llm.k2_treap import K2Treap
from aerostrata.llm.lexical_search import search_documents
from aerostrata.llm.words import WORD


def terms(text):
    return re.findall(WORD, "".join(c.lower() if c < "\x80" else c for c in text or ""))


def ranking(docs, query, k):
    """The best (score, id) of ``docs``, a list of (id, text)."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    counts = [(doc, own) for doc, own in counts if own]
    holding = Counter(term for _, own in counts for term in own)
    words = sum(own.total() for _, own in counts)
    out = []
    for doc, own in counts:
        length = 100 - 90 + 90 * own.total() * len(counts) // words
        score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[term] + 1)))
                    * (1000000000 * own[term] // (1000 * own[term] + 8 * length))
                    for term in set(terms(query)) if own[term])
        if score > 0:
            out.append((-score, doc))
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(out)[:k], 1)]


@pytest.mark.parametrize("block_bytes", [1 << 22, 600])
def test_ranking_is_that_of_all_scores(spark, docs, texts, block_bytes):
    queries = [(0, texts[0]), (1, None), (2, ""), (3, "one"), (4, "Il so, TER"), (4, "re re re"), (5, "unheard"),
               (6, " ".join(texts[k][:60] for k in range(12)))]
    found = search_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), 10,
                             block_bytes=block_bytes).collect()
    everything = [(row["doc_id"], row["text"]) for row in docs.collect()]
    assert sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found) == sorted(
        (item, *hit) for item, query in queries for hit in ranking(everything, query, 10))


def test_empty_tables(spark, docs):
    queries = spark.createDataFrame([(0, "one")], "item_id long, text string")
    assert search_documents(docs.where("false"), queries).count() == 0
    assert search_documents(docs, queries.where("false")).count() == 0


def test_tree_finds_all_of_the_best():
    draw = np.random.default_rng(2)
    for rows, columns in ((1, 1), (3, 200), (200, 3), (64, 64), (500, 900)):
        grid = draw.integers(0, 9, (rows, columns)) * (draw.random((rows, columns)) < 0.2)
        grid[0, 0] = 5
        row, column = np.nonzero(grid)
        treap = K2Treap(row, column, grid[row, column])
        for k in (1, 10):
            asked = draw.choice(rows, min(rows, 7), replace=False)
            weight = draw.integers(0, 50, len(asked))
            scores = weight @ grid[asked]
            least = max(np.sort(scores)[-k:].min(), 1)
            found, score = treap.search(asked, weight, k)
            assert dict(zip(found.tolist(), score.tolist())) == {
                k: int(s) for k, s in enumerate(scores) if s >= least}
