"""Scoring documents by the difference of two language models' losses.

A target model is counted over chosen documents and a background model over all
of them. Both are models of words, each predicted from the word before it, over
one vocabulary: all words of all documents. A text that the target model predicts
better than the background does resembles the target: its loss difference per
word is negative. No text helps to predict itself: its own words are taken out
of both models before it is scored.

The counts grow with the corpus and never meet in one place. Documents are dealt
into blocks of a bounded size. Each block counts its own words and pairs of words
and sends every count towards the part of the table that holds this pair's sum, so
a pair is sent once a block however often it occurs. On the way, the counts of
neighbouring blocks are merged: no block or stop sends more than ``FAN_OUT`` rows,
so their number grows with the corpus and not with its square. The sums return to
the blocks that asked the same way, in the order in which they were sent.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.storage import stored
from aerostrata.llm.vocabulary import Remembered

BLOCK_BYTES = 1 << 23
FAN_OUT = 256  # blocks that are merged at a stop, and parts that it sends to
STRENGTH = 256.0  # how many observations the estimate without the word before is worth
# Letters of scripts that are written without spaces count as words.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿"
WORDS = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]|[^\w\s]")
END = np.uint64(0)  # stands behind the last word of every text, and so before the first of the next

_word_hash = Remembered(lambda word: xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")),
                        most=1 << 18)


def sequences(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the words of all texts, each text closed by END, and of every
    word with the one before it; and how many of them each text has."""
    found = []
    for text in texts:
        words = WORDS.findall(text or "")
        own = np.full(len(words) + 1, END)
        own[:-1] = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
        found.append(own)
    words = np.concatenate(found or [np.zeros(0, np.uint64)])
    pairs = np.append(END, words)[:-1] * np.uint64(0x9E3779B97F4A7C15)
    pairs = ((pairs ^ pairs >> np.uint64(29)) + words) * np.uint64(0xBF58476D1CE4E5B9)
    return [words, pairs ^ pairs >> np.uint64(32)], np.array([len(own) for own in found], np.int64)


def packed(counts: np.ndarray) -> bytes:
    """Counts in as many bytes each as the largest one needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def unpacked(column: pa.ChunkedArray, sizes: list[int]) -> np.ndarray:
    """The counts of several packed arrays of the given sizes, one after another."""
    return np.concatenate([np.zeros(0, np.int64), *(
        np.frombuffer(data, f"u{len(data) // n}").astype(np.int64) for data, n in zip(column.to_pylist(), sizes))])


def _documents(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block and which of them are targets."""
    docs, marks = rows.filter(pc.invert(rows["mark"])), rows.filter(rows["mark"])
    return docs, pc.is_in(docs["id"], value_set=marks["id"].combine_chunks()).to_numpy()


_SENT = pa.schema([("sender", pa.int64()), ("order", pa.int32()), ("part", pa.int64()),
                   ("own", pa.binary()), ("n", pa.binary()), ("target", pa.binary())])
_SENT_SQL = "sender long, order int, part long, own binary, n binary, target binary"
_SUMS_SQL = "sender long, order int, part long, size long, n binary, target binary"


def _sent(sender: int, order: int, parts: int, own: np.ndarray, n: np.ndarray,
          target: np.ndarray) -> list[dict]:
    """A row for every one of ``parts`` equal parts of all hashes that has some."""
    parts = np.uint64(parts)
    within = (own >> np.uint64(32)) * parts >> np.uint64(32)
    used, starts = np.unique(within, return_index=True)
    return [{"sender": sender, "order": order, "part": k, "own": own[a:b].tobytes(), "n": packed(n[a:b]),
             "target": packed(target[a:b])} for k, a, b in zip(used.tolist(), starts, [*starts[1:], len(own)])]


def _merged(rows: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray, list[np.ndarray]]:
    """What several senders sent to one part: how much each, the place of everything
    sent among the distinct sequences, these, and their summed counts."""
    data = rows["own"].to_pylist()
    sizes = [len(x) // 8 for x in data]
    place, own = pd.factorize(np.frombuffer(b"".join(data), np.uint64), sort=True)
    return sizes, place, own, [np.bincount(place, unpacked(rows[name], sizes), len(own)).astype(np.int64)
                               for name in ("n", "target")]


def _answered(rows: pa.Table, sizes: list[int], place: np.ndarray, sums: list[np.ndarray]) -> pa.Table:
    """The sums for everything sent, each in the place of its own count."""
    out = rows.select(["sender", "order", "part"]).append_column("size", pa.array(sizes, pa.int64()))
    for name, values in zip(("n", "target"), sums):
        out = out.append_column(name, pa.array(
            [packed(values[at]) for at in np.split(place, np.cumsum(sizes)[:-1])], pa.binary()))
    return out


def _summed(sent: DataFrame, senders: int, depth: int, fan_out: int) -> tuple[DataFrame, list[int]]:
    """The sums over all senders for every row of ``sent``, and what ``count_sequences``
    returns beside them."""
    if senders <= fan_out:
        def add_up(rows: pa.Table) -> pa.Table:
            sizes, place, own, sums = _merged(rows)
            out = _answered(rows, sizes, place, sums)
            once = np.arange(len(rows)) == 0 if rows["order"][0].as_py() == 0 else np.zeros(len(rows), bool)
            for name, value in (("distinct", len(own)), ("words", sums[0].sum()), ("target_words", sums[1].sum())):
                out = out.append_column(name, pa.array(once * np.int64(value)))
            return out

        table = stored(sent.groupBy("order", "part").applyInArrow(
            add_up, f"{_SUMS_SQL}, distinct long, words long, target_words long"), "word-counts")
        size = table.agg(*map(F.sum, ("distinct", "words", "target_words"))).first()
        return table.drop("distinct", "words", "target_words"), [n or 0 for n in size]

    stop = F.floor(F.col("sender") / fan_out).alias("stop")

    def merge(rows: pa.Table) -> pa.Table:
        _, _, own, sums = _merged(rows)
        return pa.Table.from_pylist(_sent(rows["sender"][0].as_py() // fan_out, rows["order"][0].as_py(),
                                          fan_out ** (depth + 1), own, *sums), _SENT)

    def give_back(rows: pa.Table, sums: pa.Table) -> pa.Table:
        sizes, place, _, _ = _merged(rows)
        sums = sums.sort_by("part")
        return _answered(rows, sizes, place, [unpacked(sums[name], sums["size"].to_pylist())
                                              for name in ("n", "target")])

    onward = stored(sent.groupBy(stop, "order", "part").applyInArrow(merge, _SENT_SQL), "merged-counts")
    sums, size = _summed(onward, -(-senders // fan_out), depth + 1, fan_out)
    came_from = F.floor(F.col("part") / fan_out).alias("came_from")
    return sent.groupBy(stop, "order", "part").cogroup(
        sums.groupBy("sender", "order", came_from)).applyInArrow(give_back, _SUMS_SQL), size


def count_sequences(rows: DataFrame, blocks: int, fan_out: int | None = None) -> tuple[DataFrame, list[int]]:
    """For every block (``sender``), order (0: words, 1: pairs) and part of all
    sequences: how often the block's own ones occur in all documents (``n``) and in the
    targets (``target``), sorted by hash; ``size`` is their number. Beside it, the size
    of the vocabulary and the words of all documents and of the targets."""
    fan_out = fan_out or FAN_OUT

    def count(rows: pa.Table) -> pa.Table:
        docs, chosen = _documents(rows)
        orders, sizes = sequences(docs["text"].to_pylist())
        inside, out = np.repeat(chosen, sizes), []
        for order, own in enumerate(orders):
            place, own = pd.factorize(own, sort=True)
            out += _sent(rows["block"][0].as_py(), order, min(fan_out, blocks), own, np.bincount(place),
                         np.bincount(place[inside], minlength=len(own)))
        return pa.Table.from_pylist(out, _SENT)

    sent = rows.groupBy("block").applyInArrow(count, _SENT_SQL)
    return _summed(stored(sent, "block-counts") if blocks > fan_out else sent, blocks, 1, fan_out)


def places(orders: list[np.ndarray], sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order and every word: the place of its sequence among the distinct
    ones, sorted by hash, and how often the word's own text has that sequence."""
    text, out = np.repeat(np.arange(len(sizes)), sizes), []
    for own in orders:
        place, distinct = pd.factorize(own, sort=True)
        at = pd.factorize(text * len(distinct) + place)[0]
        out.append((place, np.bincount(at)[at]))
    return out


def losses(found: list[tuple[np.ndarray, np.ndarray]], sizes: np.ndarray, counts: list[np.ndarray],
           inside: np.ndarray, total: int, scale: float, distinct: int) -> np.ndarray:
    """The summed loss (nats) of every text under one model. ``counts`` has the
    model's counts of the distinct sequences of each order, ``inside`` tells which
    texts the model has counted, ``total`` how many words."""
    taken = np.repeat(inside, sizes)
    words, pairs = ((seen[place] - own * taken) * scale for (place, own), seen in zip(found, counts))
    last = np.cumsum(sizes) - 1
    before = np.append(0, words)[:-1]
    before[last - sizes + 1] = words[last]  # END stands before the first word
    chance = (words + 1) / (np.repeat(total - sizes * inside, sizes) * scale + distinct)
    lost = -np.log((pairs + STRENGTH * chance) / (before + STRENGTH))
    lost[last] = 0  # only words count
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), lost, len(sizes))


def score_by_difference(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens`` (words and punctuation marks), both
    losses per token and ``score``, target loss minus background loss (lower: more
    like the target).

    ``targets`` has the ids of the documents that the target model learns from.
    Null texts and texts without words have no tokens and null losses; without any
    target the target model gives every word the same chance. Repeated rows are
    documents of their own; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType
    size = docs.select(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    # Targets meet their documents in the block that the id leads to; without an id, the text does.
    block = lambda other: F.pmod(F.when(F.col("id").isNull(), F.xxhash64(other)).otherwise(F.xxhash64("id")),
                                 F.lit(blocks)).alias("block")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        block("text"), "id", "text", F.lit(False).alias("mark")).unionByName(
        targets.select(F.col(id_col).cast(kind).alias("id")).where("id IS NOT NULL").distinct().select(
            block("id"), "id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("mark")))
    table, (distinct, *totals) = count_sequences(rows, blocks)
    # As much text behind both models, so that both smooth alike.
    scales = (totals[1] / totals[0] if totals[0] and totals[1] else 1.0, 1.0)

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        docs, chosen = _documents(rows)
        orders, sizes = sequences(docs["text"].to_pylist())
        found = places(orders, sizes)
        counts = counts.sort_by([("order", "ascending"), ("part", "ascending")])
        parts = [counts.filter(pc.equal(counts["order"], k)) for k in range(len(orders))]
        out = [docs["id"], pa.array(sizes - 1)]
        for name, inside, total, scale in zip(("n", "target"), (np.ones(len(docs), bool), chosen), totals, scales):
            seen = [unpacked(own[name], own["size"].to_pylist()) for own in parts]
            out.append(pa.array(losses(found, sizes, seen, inside, total, scale, distinct)))
        return pa.table(out, names=["id", "n_tokens", "background", "target"])

    lost = rows.groupBy("block").cogroup(table.groupBy("sender")).applyInArrow(
        score, f"id {kind.simpleString()}, n_tokens long, background double, target double")
    per_token = lambda name: F.when(F.col("n_tokens") > 0, F.col(name) / F.col("n_tokens"))
    return (lost.select(F.col("id").alias(id_col), "n_tokens", per_token("target").alias("target_loss"),
                        per_token("background").alias("background_loss"))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))
