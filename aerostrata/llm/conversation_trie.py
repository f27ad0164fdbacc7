"""The turns that conversations share from their start.

Equal conversations are merged first. Each task then puts the different ones it
gets into a trie, and the tries are merged by their prefixes: a prefix that
several tasks know counts once. What a prefix has below it is a sum over its
conversations in which each further prefix counts where its smallest conversation
is, so no trie is ever gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.storage import stored
from aerostrata.llm.z_fast_trie import ZFastTrie

SHARD_TURNS = 1 << 18  # turns of different conversations in one trie
IDS_JOINED = 12  # bits: up to 4096 neighbouring ids make one piece of a list of them
_WORD = r"[^\x20\x09-\x0D]+"

_PARTS = ("shard long, place long, parent long, last long, depth long, key binary, words long, n long, "
          "first long, longer boolean, sequence string")


def _parts(trie: ZFastTrie, shard: int) -> pa.RecordBatch:
    """One row for every prefix in the trie, each before those below it (``last`` is
    the last of them)."""
    nodes, above, stack = [], [], [(trie.root, 0)]
    while stack:
        node, parent = stack.pop()
        stack += [(child, len(nodes)) for child in node.children.values()]
        nodes.append(node)
        above.append(parent)
    low, depth = (np.array([getattr(node, name) for node in nodes]) for name in ("low", "depth"))
    low[0] = -1  # the root stands for the empty prefix alone
    length = depth - low
    end = np.cumsum(length)
    n = [sum(value[1] for value in node.ends) for node in nodes]
    first = [min((value[2] for value in node.ends), default=None) for node in nodes]
    last = (end - 1).tolist()
    for k in range(len(nodes) - 1, 0, -1):
        up = above[k]
        n[up] += n[k]
        first[up] = first[k] if first[up] is None else min(first[up], first[k])
        last[up] = max(last[up], last[k])
    of = np.repeat(np.arange(len(nodes)), length)
    place = np.arange(len(of))
    at = place - (end - length)[of] + low[of] + 1
    parent = np.where(place == (end - length)[of], end[np.array(above)][of] - 1, place - 1)
    parent[0] = 0
    # The words of a prefix's last turn come with any sequence that has this prefix.
    words = [None] * len(nodes)
    for k in range(len(nodes) - 1, -1, -1):
        if words[k] is None:
            words[k] = nodes[k].ends[0][3]
        if words[above[k]] is None:
            words[above[k]] = words[k]
    pairs = list(zip(of.tolist(), at.tolist()))
    ends = [nodes[k].ends[0][0] if d == nodes[k].depth and nodes[k].ends else None for k, d in pairs]
    last = np.array(last)[of]
    return pa.RecordBatch.from_pydict({
        "shard": np.full(len(of), shard), "place": place, "parent": parent, "last": last, "depth": at,
        "key": pa.array([nodes[k].keys[d - 1] if d else b"" for k, d in pairs], pa.binary()),
        "words": pa.array([int(words[k][d - 1]) if d else 0 for k, d in pairs], pa.int64()),
        "n": np.array(n)[of], "first": np.array(first)[of], "longer": last > place,
        "sequence": pa.array(ends, pa.string())})


def _prefix_keys(turns: list[str]) -> list[bytes]:
    """A mark for every prefix, made from the one before and the next turn."""
    keys, mark = [], b""
    for turn in turns:
        mark = hashlib.blake2b(mark + turn.encode(), digest_size=16).digest()
        keys.append(mark)
    return keys


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes of all conversations of a task, from tries of a bounded size."""
    shard = TaskContext.get().partitionId() << 32
    trie, size = ZFastTrie(), 0
    for batch in batches:
        rows = zip(*(batch[name].to_pylist() for name in ("turns", "sequence", "n", "first")), batch["words"])
        for turns, sequence, n, first, words in rows:
            if size and size + len(turns) > SHARD_TURNS:
                yield _parts(trie, shard)
                trie, size, shard = ZFastTrie(), 0, shard + 1
            trie.insert([(_prefix_keys(turns), (sequence, n, first, words.values.to_numpy()))])
            size += len(turns) + 1
    if size:
        yield _parts(trie, shard)


def _below(shard: pa.Table) -> pa.Table:
    """What each prefix of one trie has below it there."""
    shard = shard.sort_by("place")
    column = {name: shard[name].to_numpy() for name in
              ("parent", "last", "words", "n", "first", "conv", "more")}
    counted = column["first"] == column["conv"]  # here, and in no other trie

    def total(value: np.ndarray) -> np.ndarray:
        upto = np.cumsum(value)
        return upto[column["last"]] - upto + value

    children = np.bincount(column["parent"][1:], weights=counted[1:], minlength=len(counted))
    return pa.table({
        "key": shard["key"], "depth": shard["depth"], "n_convs": shard["n_convs"], "conv": column["conv"],
        "sequence": shard["sequence"],
        "parent": pa.array(column["conv"][column["parent"]], mask=shard["depth"].to_numpy() == 0),
        "n_children": children.astype(np.int64), "n_leaves": total((counted & ~column["more"]).astype(np.int64)),
        "saved": total(column["words"] * (column["n"] - counted))})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every sequence's list of ids, whose pieces come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist()):
            if sequence == current:
                digest.update(b",")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = sequence, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"sequence": pa.array([s for s, _ in done], pa.string()),
                                          "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"sequence": [current], "ends_sha256": [digest.hexdigest()]})


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different start of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, null first, and where that is equal by a digest of role and
    text. Null roles and texts are the same as empty ones. A repeated row is a
    further turn. ``conversations`` may name further ``conv_id`` without turns. Rows
    without a conv_id and other columns are ignored; no conversations give no rows.

    A start is named by ``conv_id``, the smallest conversation that has it, and
    ``depth``, its number of turns. ``parent_conv_id`` names the start without the
    last turn; ``n_convs`` conversations have this start, ``n_children`` different
    turns follow and ``n_leaves`` different conversations that none continues begin
    with it. ``saved_tokens`` are the words that need not be read again, from here on,
    if shared turns are read once. ``ends_sha256`` is the SHA-256 of the ids that end
    here, ascending and joined by commas.

    A conversation's turns are held together as 40 bytes each, never with their text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.substring(F.sha2(F.concat(F.sha2(F.coalesce(F.col("role"), F.lit("")), 256), text), 256), 1, 32).alias("mark"),
        F.regexp_count(text, F.lit(_WORD)).alias("words"))
    whole = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "mark", "words"))).alias("turns"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        whole = named.distinct().join(whole, "conv_id", "full")
    whole = stored(whole.select(
        "conv_id", F.coalesce("turns.mark", F.array().cast("array<string>")).alias("turns"),
        F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))
        .withColumn("sequence", F.sha2(F.array_join("turns", ""), 256)), "conversations")

    different = whole.groupBy("sequence").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"),
        F.first(F.struct("turns", "words")).alias("s")).select("sequence", "n", "first", "s.turns", "s.words")
    parts = stored(different.repartitionByRange(*(F.get("turns", F.lit(k)) for k in range(4)))
                   .mapInArrow(_tries, _PARTS), "prefixes")
    nodes = parts.groupBy("key").agg(F.sum("n").alias("n_convs"), F.min("first").alias("conv"),
                                     F.max("longer").alias("more"))
    below = parts.join(nodes, "key").groupBy("shard").applyInArrow(
        _below, "key binary, depth long, n_convs long, conv long, sequence string, parent long, "
                "n_children long, n_leaves long, saved long")

    pieces = whole.groupBy("sequence", F.shiftright("conv_id", IDS_JOINED).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").mapInArrow(
        _digests, "sequence string, ends_sha256 string")
    return below.groupBy("key").agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.max("sequence").alias("sequence")).join(ends, "sequence", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
