"""Exact token counts at every prefix of a text.

For a word, the encoding of a prefix ends in exactly one token, and what stands
before that token is itself the encoding of a shorter prefix. So one pass over
the word's letters gives the count at every prefix. Strung together, the words'
counts give a text's: how many tokens its first k characters have when encoded
by themselves, for every k. They are stored as a table, which answers how many
tokens a text has, and where it must be cut to fit any budget, without the text
and without encoding anything again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.batches import split_by_size
from aerostrata.llm.vocabulary import START, UNICODE, Remembered, Vocabulary, vocabulary

GAPS = re.compile("[{s}]{{2,}}(?=[^{s}])".format(**UNICODE))


class PrefixCounts:
    """Token counts of texts and of their prefixes.

    Counts are kept as steps: by how much each further character changes the
    count. A step can be negative, as a character may complete a longer token.
    """

    def __init__(self, vocab: Vocabulary):
        if vocab.lowered:
            raise ValueError("prefix counts need a vocabulary that keeps white space")
        self.vocab = vocab
        self.of_word = Remembered(self.word_steps)

    def letters(self, letters: str) -> list[int]:
        """Tokens of every prefix of a word, from the empty one on."""
        compatible = self.vocab.compatible
        counts, last = [0] * (len(letters) + 1), [START] + [-1] * len(letters)
        for end, (token, length) in self.vocab.matches.iter(letters):
            end += 1
            if last[end] < 0 and compatible[last[end - length] << 17 | token]:
                last[end], counts[end] = token, counts[end - length] + 1
        return counts

    def word_steps(self, word: str) -> bytes:
        counts = self.letters(self.vocab.spelled(word))
        if not word.isascii():
            sizes = (len(c.encode("utf-8", "replace")) for c in word)
            counts = [counts[end] for end in accumulate(sizes, initial=0)]
        if len(word) == 3 and word[0] == "'" and word[1].isalpha():
            counts[2] = 2  # without its last letter it isn't a contraction but two words
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _total(self, word: str) -> int:
        return int(np.frombuffer(self.of_word[word], np.int16).sum())

    def _ordinary(self, text: str, words: list[str]) -> np.ndarray:
        """Steps of a text without special strings."""
        steps = np.frombuffer(b"".join(map(self.of_word.__getitem__, words)), np.int16)
        if not GAPS.search(text):
            return steps
        steps = steps.copy()
        for gap in GAPS.finditer(text):
            # The last white space goes with what follows, unless the text ends with it.
            run, end = gap[0], gap.end()
            more = self._total(run) - self._total(run[:-1]) - self._total(run[-1])
            steps[end - 1] += more
            steps[end] -= more
        return steps

    def steps(self, text: str) -> np.ndarray:
        """By how much each character changes the token count."""
        out, last = [], ""
        for k, part in enumerate(self.vocab.parts(text)):
            if k % 2 == 0:
                words = self.vocab.words(part)
                out.append(self._ordinary(part, words))
                last = words[-1] if words else ""
                continue
            # Until it is complete, a special string is ordinary text behind the last word.
            begun = last + part[:-1]
            own = self._ordinary(begun, self.vocab.words(begun)).astype(np.int64)
            counts = np.append(np.cumsum(own)[len(last):], self._total(last) + 1)
            out.append(np.diff(counts, prepend=self._total(last)).astype(np.int16))
        return np.concatenate(out)

    def count(self, text: str) -> int:
        return int(self.steps(text).sum())


def longest_fitting(steps: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(steps, dtype=np.int32) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@lru_cache(maxsize=2)
def prefix_counts(source: str) -> PrefixCounts:
    return PrefixCounts(vocabulary(source))


def _count_batches(vocabulary_json: str):
    """Texts to their steps, for about 1 MB of texts at a time: steps take twice the room."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(vocabulary_json)
        for batch in split_by_size(batches, "text"):
            steps = [counts.steps(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_bytes": batch.column("n_bytes"),
                "n_tokens": pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64()),
                "steps": pa.array([s.tobytes() for s in steps], pa.binary())})
    return run


def prefix_table(docs: DataFrame, vocabulary_json: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The token counts at every prefix of every text, to be stored and asked
    later with ``within_budget``: the id, ``n_bytes``, ``n_tokens`` and ``steps``,
    by how much each character changes the count (little-endian 16-bit integers).

    One row per input row, repeated rows included. A null text counts as empty:
    0 bytes, 0 tokens, no steps. Other columns are ignored. No shuffle.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(_count_batches(vocabulary_json), f"id {kind}, n_bytes long, n_tokens long, steps binary")
            .withColumnRenamed("id", id_col))


def within_budget(prefixes: DataFrame, limit: int) -> DataFrame:
    """For every row of a ``prefix_table``: whether its text exceeds ``limit``
    tokens (``over_limit``), and how many characters the longest prefix has that
    fits into them (``fit_chars``), in place of the steps. The texts aren't read."""

    @F.arrow_udf("long")
    def fitting(steps: pa.Array) -> pa.Array:
        return pa.array([longest_fitting(np.frombuffer(s.as_buffer(), np.int16), limit) for s in steps],
                        pa.int64())

    return prefixes.select(*(c for c in prefixes.columns if c != "steps"),
                           (F.col("n_tokens") > limit).alias("over_limit"),
                           fitting("steps").alias("fit_chars"))


def count_tokens(docs: DataFrame, vocabulary_json: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, whether it exceeds ``limit`` tokens, and
    how many characters of it fit into the limit (``fit_chars``): the answers of
    a ``prefix_table`` for one budget, without storing it."""
    return within_budget(prefix_table(docs, vocabulary_json, id_col, text_col), limit)
