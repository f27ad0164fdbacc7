"""Packing tokenised documents into as few fixed-length sequences as possible.

Pieces of one length can stand for each other, so the whole problem is told by
how many pieces each length has: one number per length, however large the
corpus. The bins are planned from these numbers. Pieces above a third of the
capacity come at most two to a bin and are matched greedily, the longest with
the longest that still fits; shorter ones, longest first, fill the smallest gap
that holds them. The plan speaks of runs of equal bins, and each piece finds
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerostrata.llm.storage import stored
from aerostrata.llm.vocabulary import Remembered, vocabulary


def plan_bins(pieces: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``pieces[length]`` pieces of every length: runs of
    (length, first rank, pieces per bin, first bin, offset), in rank order. The
    piece of rank r in a run lies in bin ``first bin + (r - first rank) // per
    bin``."""
    left = {size: n for size, n in pieces.items() if n}
    large = sorted(size for size in left if 3 * size > capacity)
    rank: dict[int, int] = defaultdict(int)
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first bin, bins)
    gaps: list[int] = []
    runs, bins = [], 0

    def place(size: int, count: int, each: int, first: int, offset: int) -> None:
        runs.append((size, rank[size], each, first, offset))
        rank[size] += count * each
        left[size] -= count * each

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not free[gap]:
                insort(gaps, gap)
            free[gap].append((first, count))

    for size in reversed(large):
        while left[size]:
            mate = next((m for m in reversed(large) if left[m] > (m == size)
                         and size + m <= capacity and m <= size), None)
            count = left[size] if mate is None else (
                left[size] // 2 if mate == size else min(left[size], left[mate]))
            place(size, count, 1, bins, 0)
            if mate is not None:
                place(mate, count, 1, bins, size)
            leave(capacity - size - (mate or 0), bins, count)
            bins += count
    for size in sorted(set(left) - set(large), reverse=True):
        while left[size]:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                count = -(-left[size] // (capacity // size))
                leave(capacity, bins, count)
                bins += count
                continue
            gap = gaps[at]
            first, there = free[gap].pop()
            if not free[gap]:
                gaps.pop(at)
            each = min(gap // size, left[size])
            count = min(there, left[size] // each)
            place(size, count, each, first, capacity - gap)
            leave(gap, first + count, there - count)
            leave(gap - each * size, first, count)
    return runs


@lru_cache(maxsize=2)
def _word_ids(source: str) -> Remembered:
    vocab, model = vocabulary(source), Tokenizer.from_str(source).model
    return Remembered(lambda word: array(
        "I", [t.id for t in model.tokenize(vocab.spelled(word))]).tobytes())


def cut_pieces(docs: DataFrame, vocabulary_json: str, capacity: int, end_id: int,
               id_col: str, text_col: str) -> DataFrame:
    """Every document's ids, ended by ``end_id``, cut into pieces of at most
    ``capacity``; of a longer document only the first piece may be shorter.
    ``task`` and ``nth`` number the pieces of one length within a task."""
    kind = docs.schema[id_col].dataType.simpleString()
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab, known = vocabulary(vocabulary_json), _word_ids(vocabulary_json)
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                out = []
                for k, part in enumerate(vocab.parts(text)):
                    out += ([array("I", [vocab.special[part]]).tobytes()] if k % 2
                            else map(known.__getitem__, vocab.words(part)))
                ids = b"".join(out) + end
                size = len(ids) // 4
                starts = [0, *range(size % capacity or capacity, size, capacity)]
                for n, (a, b) in enumerate(zip(starts, [*starts[1:], size])):
                    rows.append((doc, n, a, b - a, zlib.crc32(ids[4 * a:4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
            columns = ["id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            out = pd.DataFrame(rows, columns=columns)
            out["id"] = out["id"].astype(batch["id"].dtype)
            yield out

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text")).mapInPandas(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"))


def pack(docs: DataFrame, vocabulary_json: str, capacity: int = 1024, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece with its sequence and its offset there.

    Null and empty texts give one piece that holds only ``end_id``; repeated
    rows are packed as often as they occur; an empty table gives no rows. Only
    the number of pieces of each length (at most ``capacity`` rows) reaches the
    driver.
    """
    pieces = stored(cut_pieces(docs, vocabulary_json, capacity, end_id, id_col, text_col),
                    "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))),
                    "piece-counts")
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    runs = defaultdict(list)
    for size, *run in plan_bins({r["length"]: r["n"] for r in totals}, capacity):
        runs[size].append(run)
    plan = {size: np.array(own, np.int64).T for size, own in runs.items()}
    columns = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros((2, len(batch)), np.int64)
            for size, at in batch.groupby("length").indices.items():
                first, each, bins, offsets = plan[size]
                rank = batch["rank"].to_numpy()[at]
                k = np.searchsorted(first, rank, side="right") - 1
                nth = rank - first[k]
                sequence[at] = bins[k] + nth // each[k]
                offset[at] = offsets[k] + nth % each[k] * size
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    ranked = pieces.join(counts.drop("n"), ["task", "length"]).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("before") + F.col("nth")).alias("rank"))
    kind = ranked.schema[id_col].dataType.simpleString()
    return ranked.mapInPandas(run, f"`{id_col}` {kind}, piece int, start long, length long, "
                                   "ids_crc32 long, sequence_id long, offset long").select(columns)
