"""Benchmark passages inside training texts.

Every shard of the training words gets a full-text index; the benchmark's phrases
are searched in it, and the places found are merged into spans that can be cut
from the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerostrata.llm.fm_index import FmIndex
from aerostrata.llm.storage import stored
from aerostrata.llm.words import WORD, words_of

SHARD_WORDS = 1 << 20
BLOCK_BYTES = 1 << 22  # of benchmark text searched at once
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField(name, T.LongType()) for name in ("first_word", "last_word", "start", "end")]))),
    T.StructField("items", T.ArrayType(T.StringType()))])
_WORD = re.compile(WORD)


class Phrases(NamedTuple):
    """``distinct[numbers[start:start + length]]`` are a phrase's words; ``owner``
    indexes ``items``, the ids as strings."""

    distinct: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray
    items: list[str | None]


def phrases_of(ids: list[str | None], texts: pa.Array, length: int) -> Phrases:
    """Every run of ``length`` words of each text, or the whole of a shorter one."""
    words = words_of(texts)
    own = np.diff(words.ends)
    count = np.where(own > 0, np.maximum(own - length, 0) + 1, 0)
    owner = np.repeat(np.arange(len(own)), count)
    starts = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - words.ends[:-1], count)
    return Phrases(words.distinct, words.numbers, starts, np.minimum(own, length)[owner], owner, ids)


def _occurrences(phrases: Phrases, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the texts' words end (each text is followed by one empty place), which
    phrases occur, and at which places."""
    words = words_of(texts)
    number = pc.index_in(phrases.distinct, words.distinct).fill_null(-1).to_numpy(zero_copy_only=False)
    number = number[phrases.numbers].astype(np.int64)
    absent = np.concatenate([[0], np.cumsum(number < 0)])
    use = np.flatnonzero(absent[phrases.starts + phrases.lengths] == absent[phrases.starts])
    rows = len(words.ends) - 1
    # The place behind text k holds k, and words are numbered from ``rows``, so no
    # phrase reaches from one text into the next.
    places = np.insert(words.numbers.astype(np.int64) + rows, words.ends[1:], np.arange(rows))
    ends = words.ends + np.arange(rows + 1)
    which, where = [], []
    if use.size:
        overlap = int(phrases.lengths[use].max()) - 1
        for start in range(0, len(places), SHARD_WORDS):
            shard = places[start:start + SHARD_WORDS + overlap]
            index = FmIndex(np.append(shard, len(words.distinct) + rows))
            phrase, place = index.find(number + rows, phrases.starts[use], phrases.lengths[use])
            which.append(use[phrase])
            where.append(place + start)
    none = np.zeros(0, np.int64)
    return ends, np.concatenate([none, *which]), np.concatenate([none, *where])


def _found(phrases: Phrases, texts: pa.Array, earlier: list[dict | None]) -> list[dict]:
    """What ``FOUND`` describes for every text, with what was found earlier."""
    ends, which, where = _occurrences(phrases, texts)
    cover = np.zeros(int(ends[-1]) + 1, np.int64)
    np.add.at(cover, where, 1)
    np.add.at(cover, where + phrases.lengths[which], -1)
    row = np.searchsorted(ends, where, side="right") - 1
    pairs = np.unique(row * len(phrases.items) + phrases.owner[which])
    items: dict[int, set] = {}
    for one, item in zip((pairs // len(phrases.items)).tolist(), (pairs % len(phrases.items)).tolist()):
        items.setdefault(one, set()).add(phrases.items[item])
    for k, old in enumerate(earlier):
        if old and old["n_hit"]:
            items.setdefault(k, set()).update(old["items"])
            for span in old["spans"]:
                cover[ends[k] + span["first_word"]] += 1
                cover[ends[k] + span["last_word"] + 1] -= 1
    hit = np.cumsum(cover) > 0
    out = []
    for k in range(len(texts)):
        n_words = int(ends[k + 1] - ends[k]) - 1
        if k not in items:
            out.append({"n_words": n_words, "n_hit": 0, "spans": [], "items": []})
            continue
        own = hit[ends[k]:ends[k + 1]]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], own]))).reshape(-1, 2)
        places = [match.span() for match in _WORD.finditer(texts[k].as_py())]
        out.append({"n_words": n_words, "n_hit": int(own.sum()), "items": sorted(items[k] - {None}), "spans": [
            {"first_word": a, "last_word": b - 1, "start": places[a][0], "end": places[b - 1][1]}
            for a, b in turns.tolist()]})
    return out


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  length: int = 10, name: str = "passages", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` with a column ``name``: the passages that they share with
    ``items``, as described by ``FOUND``.

    A passage is any run of ``length`` words of an item, or the whole of a shorter
    item. ``spans`` are the merged places, as numbers of words (both ends belong to
    it) and of characters (``end`` does not); ``items`` are the ids found, sorted
    as strings. Both tables name their text ``text_col``. Null and empty texts have
    no words and match nothing; an item without an id marks words but is not
    listed, and items with the same id count as one. Repeated documents are each
    searched, other columns stay, and a column called ``name`` is replaced.

    The items are searched in blocks of about ``block_bytes`` of text, each sent to
    all tasks; there is one block unless the benchmark is larger.
    """
    docs = docs.drop(name).withColumn(name, F.lit(None).cast(FOUND))
    items = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    schema = to_arrow_schema(docs.schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        phrases = phrases_of(part["id"].to_pylist(), part["text"].combine_chunks(), length)

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _found(phrases, batch[text_col], batch[name].to_pylist())
                columns = [pa.array(found, field.type) if field.name == name else batch[field.name].cast(field.type)
                           for field in schema]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

        docs = docs.mapInArrow(search, docs.schema)
        if block < blocks - 1:
            docs = stored(docs, "searched")
    return docs


def without_passages(found: DataFrame, text_col: str = "text", name: str = "passages") -> Column:
    """The text of a row of ``find_passages`` without the spans found; null stays null."""
    text, spans = F.col(text_col), F.col(f"{name}.spans")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("long")))
    return F.when(text.isNotNull(), F.array_join(F.zip_with(starts, ends, lambda start, end: text.substr(
        (start + 1).cast("int"), (end - start).cast("int"))), ""))
