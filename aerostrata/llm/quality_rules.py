"""Quality rules as weak supervision.

Each rule looks at one statistic of a text and votes good or bad, or abstains.
How far a rule can be trusted is estimated from how the rules agree over the
whole corpus, by expectation-maximisation with the true quality hidden. Rules
that agree more than the quality explains say the same thing twice, so they share
their weight. A text is kept by the probability that it is good given its votes,
rather than only if every rule passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Words of marks alone, marks repeated three times, and words in capitals.
NO_LETTERS = r"(?<![^\x20\x09-\x0D])[^\p{L}\p{N}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"
REPEATED_MARK = r"([^\p{L}\p{N}\s.])\1\1"
CAPITALS = r"(?<!\p{L})\p{Lu}{2,}+(?!\p{L})"
SENTENCE_END = r"[.!?:;…。！？][\s\p{Pe}\p{Pf}\"']*$"
WINDOW = 5
GOOD, BAD, ABSTAIN = 1, -1, 0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of five words found twice or more."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b).cast("long")

    def repeated(windows: Column) -> Column:
        place = _with(F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k")))),
                      lambda s: F.transform(F.filter(s, lambda x, k: (
                          (k > 0) & F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)))
                          | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["k"]))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _with(F.array_sort(place), covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda k: F.xxhash64(
        *(F.get(hashes, k + i) for i in range(WINDOW))))
    return F.when(F.size(hashes) < WINDOW + 1, F.lit(0).cast("long")).otherwise(_with(windows, repeated))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics that the rules look at, one row per document."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of_words(words: Column) -> Column:
        total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, b: a + b).cast("long")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            total(F.transform(words, F.length)).alias("word_chars"),
            F.size(F.array_distinct(words)).cast("long").alias("distinct_words"),
            _with(F.transform(words, lambda w: F.xxhash64(w)), _repeated_words).alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        F.col(id_col),
        _with(F.filter(F.split(text, SPACE, -1), lambda w: w != ""), of_words).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        *(F.regexp_count(text, F.lit(pattern)).cast("long").alias(name) for name, pattern in (
            ("n_wordless", NO_LETTERS), ("n_repeated_marks", REPEATED_MARK), ("n_capitals", CAPITALS))),
        _with(lines, lambda own: F.struct(
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            F.size(own).cast("long").alias("n_lines"),
            F.size(F.filter(own, lambda line: line.rlike(SENTENCE_END))).cast("long").alias("n_ended"))).alias("l"),
    ).select(id_col, "w.*", "n_symbols", "n_wordless", "n_repeated_marks", "n_capitals", "l.*")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes() -> dict[str, Column]:
    """What every rule says of a row of ``text_statistics``."""
    words, col = F.greatest(F.col("n_words"), F.lit(1)), F.col
    length = col("word_chars") / words
    return {
        "symbols": _vote(50 * col("n_symbols") < words, 10 * col("n_symbols") > words),
        "repeated_marks": _vote(col("n_repeated_marks") == 0, 20 * col("n_repeated_marks") > words),
        "wordless": _vote(20 * col("n_wordless") < words, 5 * col("n_wordless") > words),
        "capitals": _vote(20 * col("n_capitals") < words, 3 * col("n_capitals") > words),
        "sentences": _vote(2 * col("n_ended") > col("n_lines"), 10 * col("n_ended") < col("n_lines")),
        "lines": _vote(col("n_dup_lines") == 0, 10 * col("n_dup_lines") > 3 * col("n_lines")),
        "repeats": _vote(20 * col("n_repeat_words") < words, 10 * col("n_repeat_words") > words),
        "word_length": _vote(length.between(3.5, 6.5), ~length.between(3, 7)),
        "length": _vote(col("n_words") >= 50, col("n_words") < 20),
        "variety": _vote(5 * col("distinct_words") > 3 * words, 10 * col("distinct_words") < 3 * words),
    }


class LabelModel:
    """What votes say about the hidden quality: ``share`` of good texts, ``chance`` of
    every vote of a rule on bad and on good texts, and the ``weight`` of a rule."""

    VOTES = (BAD, ABSTAIN, GOOD)
    # A rule seldom calls a good text bad but misses more than half of the bad ones,
    # since texts fail in different ways. Held as strongly as ten texts would support it.
    BELIEF = np.array([[0.4, 0.1, 0.5], [0.01, 0.19, 0.8]])
    STRENGTH = 10

    def __init__(self, n_rules: int):
        self.share = 0.7
        self.chance = np.repeat(self.BELIEF[:, None], n_rules, axis=1)
        self.weight = np.ones(n_rules)

    def evidence(self) -> np.ndarray:
        """What each vote of each rule adds to the log odds of a good text."""
        return self.weight[:, None] * np.log(self.chance[1] / self.chance[0])

    def good(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are good."""
        rules = np.arange(patterns.shape[1])
        odds = math.log(self.share / (1 - self.share)) + self.evidence()[rules, patterns + 1].sum(1)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def _shared_weights(self, patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """One over the number of rules that say the same: the sum of a rule's
        correlations with all rules among texts of equal quality."""
        good = self.good(patterns)
        together = 0
        for part in (good * texts, (1 - good) * texts):
            centred = patterns - part @ patterns / max(part.sum(), 1e-9)
            together = together + (centred * part[:, None]).T @ centred
        spread = np.sqrt(np.diag(together)) + 1e-9
        alike = np.clip(together / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(alike, 1)
        return 1 / alike.sum(1)

    def _settle(self, patterns: np.ndarray, texts: np.ndarray, close: float = 1e-9) -> None:
        """Every round makes the votes likelier under the model, by less each time; it
        ends when no probability moves by more than ``close``."""
        one_hot = patterns[:, :, None] + 1 == np.arange(3)
        good, moved = self.good(patterns), 1.0
        while moved > close:
            for side, part in enumerate(((1 - good) * texts, good * texts)):
                seen = np.einsum("p,prv->rv", part, one_hot) + self.STRENGTH * self.BELIEF[side]
                self.chance[side] = seen / seen.sum(1, keepdims=True)
            self.share = (0.7 * self.STRENGTH + good @ texts) / (self.STRENGTH + texts.sum())
            before, good = good, self.good(patterns)
            moved = abs(good - before).max(initial=0)

    def fit(self, patterns: np.ndarray, texts: np.ndarray, close: float = 0.01) -> LabelModel:
        """Learn from every pattern of votes and the number of texts that have it.

        What the rules still have in common once the qualities are estimated sets their
        weights, with which these are estimated again. The weights are a mean over all
        rounds, so each round moves them less and they settle."""
        for done in count(1):
            self._settle(patterns, texts)
            step = (self._shared_weights(patterns, texts) - self.weight) / done
            self.weight = self.weight + step
            if abs(step).max(initial=0) < close:
                return self


def judge(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Statistics, ``base_failed``, ``p_good`` and ``kept`` of every document.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    windows that repeat; such texts are never kept, and the rules' accuracies are
    estimated on the others. Those are kept if ``p_good``
    reaches the threshold. Null and empty texts have no words and fail; repeated
    rows are judged alike; an empty table gives no rows. At most one row for
    every pattern of votes reaches the driver.
    """
    own = votes()
    stats = stored(text_statistics(docs, id_col, text_col), "text-statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stats.where(~failed).groupBy(*(v.alias(k) for k, v in own.items())).count().collect()
    patterns = np.array([[row[k] for k in own] for row in counted], np.int64).reshape(len(counted), len(own))
    model = LabelModel(len(own)).fit(patterns, np.array([row["count"] for row in counted], np.float64))
    odds = reduce(lambda a, b: a + b, [
        F.when(vote == BAD, float(bad)).when(vote == GOOD, float(good)).otherwise(float(none))
        for vote, (bad, none, good) in zip(own.values(), model.evidence())],
        F.lit(math.log(model.share / (1 - model.share))))
    return stats.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (1 / (1 + F.exp(-odds))).alias("p_good")).select(
        "*", (~F.col("base_failed") & (F.col("p_good") >= threshold)).alias("kept"))
