"""A factorisation machine that scores the quality of documents.

Features are the hashed words of a text, statistics of its structure and its
length, each statistic cut into steps. Besides its own weight every feature has
a short vector, and the product of two vectors is the weight of the pair. The
sum over all pairs equals half of (square of the sum - sum of the squares), so
scoring takes time linear in the number of features.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 16
STEPS = 16
SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")


def structure(text: str, words: list[str], distinct: set[str]) -> list[int]:
    """Statistics of a text's structure and length, each as a step 0 to 15."""
    n = max(len(words), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    shares = (
        len(SYMBOLS.findall(text)) / n,
        sum(map(str.isupper, words)) / n,
        1 - len(distinct) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        text.count("!") / n,
        sum(map(str.isdigit, text)) / max(len(text), 1),
        len(text) / n / 32,
    )
    steps = [min(int(share * STEPS + 0.999), STEPS - 1) for share in shares]
    return [*steps, min(int(math.log2(len(words) + 1)), STEPS - 1)]


STATISTICS = 9
N_FEATURES = WORD_BUCKETS + STATISTICS * STEPS


def features(text: str) -> tuple[list[int], float]:
    """The features present in a text, statistics first, and the value that its
    word features have (statistics have 1)."""
    words = text.split()
    distinct = set(words)
    own = [WORD_BUCKETS + k * STEPS + step
           for k, step in enumerate(structure(text, words, distinct))]
    hashed = {zlib.crc32(w.encode("utf-8", "replace")) % WORD_BUCKETS for w in distinct}
    return own + sorted(hashed), 0.3 / math.sqrt(max(len(hashed), 1))


class _Batch:
    """The features of several texts, one after another."""

    def __init__(self, rows: list[tuple[list[int], float]]):
        self.starts = np.cumsum([0, *(len(own) for own, _ in rows[:-1])])
        self.sizes = np.array([len(own) for own, _ in rows])
        self.index = np.concatenate([np.asarray(own, np.int64) for own, _ in rows])
        value = np.repeat(np.array([v for _, v in rows], np.float32), self.sizes)
        self.value = np.where(self.index >= WORD_BUCKETS, np.float32(1), value)


@dataclass
class Machine:
    bias: float
    weights: np.ndarray  # one for each feature
    vectors: np.ndarray  # one row for each feature

    def margins(self, batch: _Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.vectors[batch.index] * batch.value[:, None]
        sums = np.add.reduceat(scaled, batch.starts)
        squares = np.add.reduceat(scaled * scaled, batch.starts)
        linear = np.add.reduceat(self.weights[batch.index] * batch.value, batch.starts)
        return self.bias + linear + 0.5 * (sums ** 2 - squares).sum(1), sums, scaled

    def scores(self, texts: list[str], at_once: int = 256) -> np.ndarray:
        found = [self.margins(_Batch([features(t) for t in texts[k:k + at_once]]))[0]
                 for k in range(0, len(texts), at_once)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found or [np.zeros(0)]), -30, 30)))


def fit(rows: list[tuple[list[int], float]], labels: np.ndarray, rank: int = 6, epochs: int = 12,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> Machine:
    """Logistic loss, steps scaled by each weight's own past gradients."""
    random = np.random.default_rng(seed)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    machine = Machine(math.log(share / (1 - share)), np.zeros(N_FEATURES, np.float32),
                      random.normal(0, 0.01, (N_FEATURES, rank)).astype(np.float32))
    past_w, past_v = np.full(N_FEATURES, 1e-2), np.full((N_FEATURES, rank), 1e-2)
    for _ in range(epochs if len(rows) else 0):
        order = random.permutation(len(rows))
        for k in range(0, len(order), 64):
            at = order[k:k + 64]
            batch = _Batch([rows[i] for i in at])
            margin, sums, scaled = machine.margins(batch)
            slope = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[at]
            each = np.repeat(slope, batch.sizes) * batch.value
            used, place = np.unique(batch.index, return_inverse=True)
            grad_w = np.bincount(place, each, len(used)) + decay * machine.weights[used]
            by_vector = each[:, None] * (np.repeat(sums, batch.sizes, axis=0) - scaled)
            grad_v = np.stack([np.bincount(place, column, len(used)) for column in by_vector.T], 1)
            grad_v += decay * machine.vectors[used]
            past_w[used] += grad_w ** 2
            past_v[used] += grad_v ** 2
            machine.weights[used] -= rate * grad_w / np.sqrt(past_w[used])
            machine.vectors[used] -= 0.3 * rate * grad_v / np.sqrt(past_v[used])
    return machine


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, never learned from. A null id is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> Machine:
    """Fit on the labelled documents outside the held-out quarter: on all of
    them, or on ``most`` of them, drawn by a hash of the id. Where ids repeat among the
    documents, twice ``most`` rows are used at most. Only their features reach the driver. Null texts count as empty; without any labelled row the
    machine gives every text the score 0.5."""
    drawn = (labels.where(F.col(label_col).isNotNull() & ~held_out(id_col))
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
             .orderBy(F.xxhash64("id"), "id", "label").limit(most))

    @F.pandas_udf("struct<own: array<int>, value: double>")
    def featured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t) for t in texts], columns=["own", "value"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
            .join(F.broadcast(drawn), "id").select("id", "label", featured("text").alias("f"))
            .limit(2 * most).toPandas().sort_values(["id", "label"], kind="stable"))
    return fit([(f["own"], f["value"]) for f in rows["f"]], rows["label"].to_numpy())


def score_column(docs: DataFrame, machine: Machine, text_col: str = "text") -> Column:
    """The score of every text, 0 to 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    return score(F.coalesce(F.col(text_col), F.lit("")))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` and ``predicted``."""
    machine = train(docs, labels, id_col=id_col, text_col=text_col)
    return docs.select(F.col(id_col), held_out(id_col).alias("held_out"),
                       score_column(docs, machine, text_col).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that reach the threshold, with all their columns."""
    machine = train(docs, labels, id_col=id_col, text_col=text_col)
    return docs.where(score_column(docs, machine, text_col) >= threshold)
