"""Quality rules, against the same statistics, votes and verdicts worked out in
Python. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import regex
from pyspark.sql import functions as F

from aerostrata.llm import quality_rules, queries
from aerostrata.llm.quality_rules import ABSTAIN, BAD, GOOD, LabelModel

from .conftest import document_rows


def vote(good, bad):
    return BAD if bad else GOOD if good else ABSTAIN


def judged(text):
    """The statistics that are returned, and every rule's vote."""
    text = text or ""
    words = regex.findall(r"[^\x20\x09-\x0D]+", text)
    n, chars = len(words), sum(map(len, words))
    lines = [x for x in text.split("\n") if regex.search(r"[^\x20\x09-\x0D]", x)]
    often = Counter(tuple(words[k:k + 5]) for k in range(n - 4))
    repeated = len({k + i for k in range(n - 4) if often[tuple(words[k:k + 5])] > 1 for i in range(5)})
    symbols = len(regex.findall("[#*$%&|<>]", text))
    marks = len(regex.findall(quality_rules.REPEATED_MARK, text))
    wordless = sum(not regex.search(r"[\p{L}\p{N}]", w) for w in words)
    capitals = len(regex.findall(r"(?<!\p{L})\p{Lu}{2,}+(?!\p{L})", text))
    ended = sum(bool(regex.search(quality_rules.SENTENCE_END, x)) for x in lines)
    twice, most, length = len(lines) - len(set(lines)), max(n, 1), chars / max(n, 1)
    votes = (vote(50 * symbols < most, 10 * symbols > most), vote(marks == 0, 20 * marks > most),
             vote(20 * wordless < most, 5 * wordless > most), vote(20 * capitals < most, 3 * capitals > most),
             vote(2 * ended > len(lines), 10 * ended < len(lines)), vote(twice == 0, 10 * twice > 3 * len(lines)),
             vote(20 * repeated < most, 10 * repeated > most), vote(3.5 <= length <= 6.5, not 3 <= length <= 7),
             vote(n >= 50, n < 20), vote(5 * len(set(words)) > 3 * most, 10 * len(set(words)) < 3 * most))
    return (n, chars, symbols, twice, repeated, n < 10 or 100 * repeated > 20 * n), votes


def test_verdicts_match_a_direct_computation(spark, docs, no_docs, texts):
    odd = ["##word## *** | | a$$ b&&& c%%% " * 12, "LOUD WORDS ALL OVER!!! " * 2 + "and some more of them here",
           "ends here. \n\nOr not\n" * 9, "a b c d e f g h i j k l m n o p", "(quoted.)\n'so?'\nno end\n one two three four five six seven"]
    everything = docs.unionByName(document_rows(spark, odd).withColumn("doc_id", F.col("doc_id") + len(texts)))
    own = {k: judged(text) for k, text in enumerate(texts + odd)}
    rows = quality_rules.judge(everything).collect()
    assert len(rows) == len(own) + 1
    counted = Counter(own[r.doc_id][1] for r in rows if not r.base_failed)
    patterns = np.array(list(counted), int)
    model = LabelModel(patterns.shape[1]).fit(patterns, np.array(list(counted.values()), float))
    for row in rows:
        statistics, votes = own[row.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                row.base_failed) == statistics
        good = model.good(np.array([votes]))[0]
        assert abs(row.p_good - good) < 1e-6 and row.kept == (not row.base_failed and good >= 0.5)
    assert quality_rules.judge(no_docs).count() == 0


def test_rules_that_say_the_same_share_their_weight():
    draw = np.random.default_rng(1)
    bad = draw.random(20000) < 0.1
    rules = [np.where(draw.random(20000) < np.where(bad, 0.7, 0.02), BAD, GOOD) for _ in range(4)]
    rules += [rules[0]] * 3  # one rule four times in all
    patterns, texts = np.unique(np.stack(rules, 1), axis=0, return_counts=True)
    model = LabelModel(7).fit(patterns, texts.astype(float))
    assert model.weight[[0, 4, 5, 6]].max() < 0.4 and model.weight[1:4].min() > 0.7
    assert model.good(np.array([[GOOD, BAD, BAD, BAD, GOOD, GOOD, GOOD]]))[0] < 0.1
    assert model.good(np.array([[GOOD] * 7]))[0] > 0.9


def test_verdicts_agree_with_labels(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).collect()}
    rows = [r for r in queries.document_quality_rules(spark, sf_mid).collect()
            if r.doc_id in labels and not r.base_failed]
    assert sum(r.kept == (labels[r.doc_id] == 1) for r in rows) >= 0.99 * len(rows) > 0
