"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter sequences of one to three
characters in order. A document is compared with every profile by how far its
own most frequent sequences are out of place there; the nearest language wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.quality_classifier import held_out

UNDETERMINED = "und"
PIECE = 1 << 20  # characters counted at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def sequences(text: str) -> np.ndarray:
    """All sequences of one to three characters, 21 bits to a character. Runs of
    other characters than letters count as one gap, written 0; gaps alone don't
    count."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, 0)
    codes = np.concatenate([[0], codes[(codes > 0) | (np.append(codes[1:], 0) > 0)], [0]])
    if not codes.any():
        return np.zeros(0, np.int64)
    two = codes[:-1] << 21 | codes[1:]
    three = codes[:-2] << 42 | two[1:]
    return np.concatenate([codes[codes > 0], two[two > 0], three])


def _pieces(texts: Iterable[str]) -> Iterator[str]:
    """The texts in order, joined or cut to about ``PIECE`` characters."""
    joined, size = [], 0
    for text in texts:
        for start in range(0, len(text), PIECE):
            joined.append(text[start:start + PIECE])
            size += len(joined[-1]) + 1
            if size >= PIECE:
                yield "\n".join(joined)
                joined, size = [], 0
    if joined:
        yield "\n".join(joined)


def counted(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of the texts and how often each occurs."""
    grams, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for piece in _pieces(texts):
        more, often = np.unique(sequences(piece), return_counts=True)
        if grams.size:
            more, place = np.unique(np.concatenate([grams, more]), return_inverse=True)
            often = np.bincount(place, np.concatenate([n, often])).astype(np.int64)
        grams, n = more, often
    return grams, n


def profiles(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang") -> dict[str, list[int]]:
    """The ``length`` most frequent sequences of every language, counted over
    all documents with a language outside the held-out quarter."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = counted(texts)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    counts = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out(id_col))
              .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
              .mapInPandas(run, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    found: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        found.setdefault(row["lang"], []).append(row["gram"])
    return found


class Nearest:
    """Out-of-place distances to all profiles at once."""

    def __init__(self, known: dict[str, list[int]], length: int):
        self.langs, self.length = sorted(known), length
        self.grams = np.unique(np.concatenate([known[k] for k in self.langs] or [np.zeros(1, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, known[lang]), k] = np.arange(len(known[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        grams, n = counted([text or ""])
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-n, kind="stable")[:self.length]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        away = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        best = int(away.argmin())
        return self.langs[best], float(1 - away[best] / (self.length * len(top)))


def identify(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang") -> DataFrame:
    """One row per document: id, ``held_out``, ``lang_pred`` and ``score``.

    ``score`` is 1 if every frequent sequence stands where the language's
    profile has it, 0 if none occurs there. Null texts and texts without letters
    give ``und`` and 0, as does everything if no row has a language. Equally near
    languages: the first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        profiles(docs, length, id_col, text_col, lang_col))

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        find = Nearest(shared.value, length)
        return pd.DataFrame([find(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.select(F.col(id_col), held_out(id_col).alias("held_out"),
                        nearest(F.col(text_col)).alias("found"))
            .select(id_col, "held_out", "found.lang_pred", "found.score"))
