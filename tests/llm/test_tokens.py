"""Counts, ids, decoded texts and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerostrata.llm import codec, packing, token_counts

from .conftest import vocabulary_text

SPACED, LOWERED = "byte_bpe_50k.json", "word_bpe_49k.json"


@lru_cache
def library(name):
    return Tokenizer.from_str(vocabulary_text(name))


def test_counts_match_the_library(docs, no_docs, texts):
    own = library(SPACED)
    rows = token_counts.count_tokens(docs, vocabulary_text(SPACED), limit=20).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(own.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 20)
        assert len(own.encode(text[:row.fit_chars], add_special_tokens=False).ids) <= 20
    assert token_counts.count_tokens(no_docs, vocabulary_text(SPACED)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"ab'rels  \n!é1½\u3000日", "'re", "'ll", "the", "<|endoftext|>", "<|"]),
                max_size=20).map("".join), st.integers(0, 8))
def test_counts_at_every_prefix(text, budget):
    own, counts = library(SPACED), token_counts.prefix_counts(vocabulary_text(SPACED))
    expected = [len(own.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
    steps = counts.steps(text)
    assert [0, *np.cumsum(steps).tolist()] == expected
    fits = max(k for k, n in enumerate(expected) if n <= budget)
    assert token_counts.longest_fitting(steps, budget) == fits


def test_stored_counts_answer_any_budget(docs, texts, spark, tmp_path):
    path = str(tmp_path / "prefixes")
    token_counts.prefix_table(docs, vocabulary_text(SPACED)).write.parquet(path)
    own = library(SPACED)
    for budget in (0, 7, 150):
        for row in token_counts.within_budget(spark.read.parquet(path), budget).collect():
            text = texts[row.doc_id] or ""
            size = lambda k: len(own.encode(text[:k], add_special_tokens=False).ids)
            assert row.over_limit == (size(len(text)) > budget) and size(row.fit_chars) <= budget
            assert row.fit_chars == len(text) or size(row.fit_chars + 1) > budget


def test_counts_leave_the_task_before_all_texts_are_read():
    texts = ["ab " * 100_000] * 12
    whole = pa.RecordBatch.from_pydict({"id": range(12), "text": texts, "n_bytes": [300_000] * 12})
    parts = list(token_counts._count_batches(vocabulary_text(SPACED))(iter([whole])))
    assert [k for part in parts for k in part.column("id").to_pylist()] == list(range(12))
    assert max(part.num_rows for part in parts) <= 4


def test_all_characters_match_the_library():
    """Every code point, between letters, numbers and marks. Of the large blocks of
    ideographs and syllables, each 64th row of 64 stands for the others."""
    spaced, lowered = library(SPACED), library(LOWERED)
    counts = token_counts.prefix_counts(vocabulary_text(SPACED))
    ids = codec.codec(vocabulary_text(LOWERED))
    for start in range(0, 0x34000, 64):
        large = 0x3400 <= start < 0xF900 and not 0xA000 <= start < 0xAC00 or 0x17000 <= start < 0x18C00 or (
            start >= 0x20000)
        if 0xD800 <= start < 0xE000 or large and start % 4096:
            continue
        text = " ".join(f"a{c}1{c}\u0323\u0301" for c in map(chr, range(start, start + 64)))
        assert counts.count(text) == len(spaced.encode(text, add_special_tokens=False).ids), hex(start)
        expected = np.array(lowered.encode(text, add_special_tokens=False).ids, "<u4")
        assert ids.encode(text) == expected.tobytes(), hex(start)


def test_round_trip_matches_the_library(docs, texts):
    own = library(LOWERED)
    for row in codec.round_trip(docs, vocabulary_text(LOWERED)).collect():
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = own.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_is_complete_and_gapless(docs, no_docs, texts):
    own, capacity = library(SPACED), 64
    rows = packing.pack(docs, vocabulary_text(SPACED), capacity=capacity).collect()
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        piece = np.array(ids[row.start:row.start + row.length], "<u4")
        assert len(piece) == row.length and row.ids_crc32 == zlib.crc32(piece.tobytes())
        assert row.length == capacity or row.piece == 0
    assert max(ends.values()) <= capacity
    assert packing.pack(no_docs, vocabulary_text(SPACED)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 40), max_size=12))
def test_plan_places_every_piece_once(pieces):
    gaps, placed = {}, {}
    for size, first, each, bins, offset in packing.plan_bins(pieces, 30):
        placed.setdefault(size, []).append((first, each, bins, offset))
    for size, runs in placed.items():
        ends = [r[0] for r in runs[1:]] + [pieces[size]]
        for (first, each, bins, offset), end in zip(runs, ends):
            for k in range(end - first):
                gaps.setdefault(bins + k // each, []).append((offset + k % each * size, size))
    assert {s: n for s, n in pieces.items() if n} == {
        s: sum(own == s for place in gaps.values() for _, own in place) for s in placed}
    for place in gaps.values():
        at = 0
        for offset, size in sorted(place):
            assert offset == at
            at += size
        assert at <= 30
