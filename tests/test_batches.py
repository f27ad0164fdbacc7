"""Cutting Arrow batches by the size of a column."""

from __future__ import annotations

import pyarrow as pa

from aerostrata.functions.batches import split_by_size


def test_batches_are_cut_by_size_and_keep_every_row():
    texts = ["a" * 6, None, "", "b" * 30, "c", "é" * 3, None, "d" * 4]
    whole = pa.RecordBatch.from_pydict({"k": range(8), "text": texts})
    empty = whole.slice(0, 0)
    parts = list(split_by_size([empty, whole, whole.slice(6)], "text", most=10))
    assert len(parts) > 3 and all(part.num_rows for part in parts)
    assert sum((part.column("text").to_pylist() for part in parts), []) == texts + texts[6:]
    assert all(sum(len((t or "").encode()) for t in part.column("text").to_pylist()[1:]) < 10 for part in parts)
