"""Encoding and decoding with a byte-pair vocabulary in linear time.

The encoder takes the longest token at each place and keeps it if it agrees
with the token before; if not, it tries shorter ones and steps back when none
is left. A place that once led nowhere is never entered again, so every place
is visited a bounded number of times. The decoder copies the tokens' texts out
of one buffer by an offset table.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.vocabulary import START, Remembered, Vocabulary, vocabulary

DECODE_AT_ONCE = 1 << 18


class Codec:
    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.of_word = Remembered(
            lambda word: array("I", self.letters(vocab.spelled(word))).tobytes())
        texts = [(vocab.names.get(i, "") + " ").encode() for i in range(max(vocab.names) + 1)]
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.length = {i: len(t) for t, i in vocab.ids.items()}
        self.shorter = {i: next((vocab.ids[t[:k]] for k in range(len(t) - 1, 0, -1)
                                 if t[:k] in vocab.ids), -1) for t, i in vocab.ids.items()}

    def letters(self, letters: str) -> list[int]:
        """The token ids of one word."""
        longest = [-1] * len(letters)
        for end, (token, length) in self.vocab.matches.iter(letters):
            longest[end + 1 - length] = token  # longer ones end later
        compatible, length, shorter = self.vocab.compatible, self.length, self.shorter
        ids: list[int] = []
        dead: set[int] = set()
        at, before, token, size = 0, START, longest[0], len(letters)
        while True:
            while token < 0:  # nothing fits here: shorten the token before
                dead.add(at)
                token = ids.pop()
                at -= length[token]
                before = ids[-1] if ids else START
                token = shorter[token]
            end = at + length[token]
            if end in dead or not compatible[before << 17 | token]:
                token = shorter[token]
                continue
            ids.append(token)
            if end == size:
                return ids
            at, before, token = end, token, longest[end]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for k, part in enumerate(self.vocab.parts(text)):
            if k % 2:
                out.append(array("I", [self.vocab.special[part]]).tobytes())
            else:
                out += map(self.of_word.__getitem__, self.vocab.words(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> Iterator[bytes]:
        """The tokens' texts with a space between them, in blocks."""
        every = np.frombuffer(ids, np.uint32)
        for k in range(0, len(every), DECODE_AT_ONCE):
            block = every[k:k + DECODE_AT_ONCE]
            sizes = self.sizes[block]
            shift = self.offsets[block] - (np.cumsum(sizes) - sizes)
            text = self.buffer[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()
            yield text if k + DECODE_AT_ONCE < len(every) else text[:-1]


@lru_cache(maxsize=2)
def codec(source: str) -> Codec:
    return Codec(vocabulary(source))


def encode_texts(docs: DataFrame, vocabulary_json: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids (binary, little-endian unsigned 32-bit) of every text.

    One row per input row with the id and ``ids``; null texts count as empty
    and have no tokens. Other columns are ignored. No shuffle.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary_json)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "ids": [own.encode(t) for t in batch["text"]]})

    return (docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, vocabulary_json: str, id_col: str = "doc_id") -> DataFrame:
    """The decoded text of every row of ``encode_texts``."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary_json)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text": [
                b"".join(own.decode(ids)).decode() for ids in batch["ids"]]})

    return (encoded.select(F.col(id_col).alias("id"), "ids")
            .mapInPandas(run, f"id {kind}, text string").withColumnRenamed("id", id_col))


def round_trip(docs: DataFrame, vocabulary_json: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode every text, decode it again and return both results' digests:
    ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``. Ids and decoded texts
    never leave the task, which keeps long texts out of the result.

    One row per input row; null texts count as empty. No shuffle.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary_json)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids, decoded = own.encode(text), hashlib.sha256()
                for block in own.decode(ids):
                    decoded.update(block)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    return (docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(run, f"id {kind}, n_tokens long, ids_sha256 string, "
                              "decoded_sha256 string").withColumnRenamed("id", id_col))
