"""Benchmark passages, against a search that compares all runs of words. All texts
are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from aerostrata.llm import decontamination
from aerostrata.llm.decontamination import find_passages, without_passages
from aerostrata.llm.fm_index import FmIndex, suffix_order
from aerostrata.llm.words import WORD


def lowered(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def expected(text, items, length):
    words = re.findall(WORD, lowered(text))
    hit, found = set(), set()
    for item, phrase in items:
        own = re.findall(WORD, lowered(phrase))
        for start in range(max(len(own) - length, 0) + 1 if own else 0):
            run = own[start:start + length]
            for k in range(len(words) - len(run) + 1):
                if words[k:k + len(run)] == run:
                    hit |= set(range(k, k + len(run)))
                    found.add(item)
    return len(words), len(hit), sorted(str(item) for item in found if item is not None)


@pytest.fixture(scope="module")
def tables(spark, docs, texts):
    draw = random.Random(5)
    items = [(1, "One"), (2, None), (3, " .,"), (None, "b C"), (10, "ab ab ab ab ab"), (4, "x" * 5000), (4, "D")]
    for k in range(12):
        words = (texts[k] or "").split()
        start = draw.randrange(100)
        items.append((20 + k, " ".join(words[start:start + draw.randint(3, 18)]).upper() + ("" if k % 2 else " zz")))
    return docs, spark.createDataFrame(items, "item_id long, text string"), items


@pytest.mark.parametrize("block_bytes, shard", [(1 << 22, 1 << 20), (2500, 1 << 20), (1 << 22, 50)])
def test_passages_are_those_of_a_plain_search(tables, monkeypatch, block_bytes, shard):
    docs, benchmark, items = tables
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    rows = find_passages(docs, benchmark, length=6, block_bytes=block_bytes).collect()
    assert len(rows) == docs.count()
    for row in rows:
        found = row["passages"]
        assert (found["n_words"], found["n_hit"], found["items"]) == expected(row["text"], items, 6), row["doc_id"]
        assert sum(s["last_word"] - s["first_word"] + 1 for s in found["spans"]) == found["n_hit"]


def test_spans_are_cut_from_the_text(spark):
    docs = spark.createDataFrame([(1, "É one, TWO  three. four two three!"), (2, None), (3, "nothing here")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    found = find_passages(docs, items)
    assert [row[0] for row in found.orderBy("doc_id").select(without_passages(found)).collect()] == [
        "É one, . four !", None, "nothing here"]


def test_empty_tables(tables):
    docs, benchmark, _ = tables
    assert find_passages(docs.where("false"), benchmark).count() == 0
    assert find_passages(docs, benchmark.where("false")).where("passages.n_hit > 0").count() == 0


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(1)
    for size, letters in ((1, 2), (5, 2), (300, 3), (63, 1), (64, 2), (127, 2), (2000, 20)):
        text = np.append(draw.integers(0, letters, size), letters)
        assert suffix_order(text).tolist() == sorted(range(size + 1), key=lambda k: text[k:].tolist())
        phrases = [draw.integers(0, letters, length) for length in (1, 2, 3, 5, 2, 1, 4)]
        lengths = np.array([len(phrase) for phrase in phrases])
        which, where = FmIndex(text).find(np.concatenate(phrases), np.cumsum(lengths) - lengths, lengths)
        assert sorted(zip(which.tolist(), where.tolist())) == [
            (k, place) for k, phrase in enumerate(phrases) for place in range(size + 1)
            if text[place:place + len(phrase)].tolist() == phrase.tolist()]
