"""Near duplicates: texts whose sets of five-word sequences are alike.

Every distinct text gets a row of MinHash values. Texts that agree in a band of
them are candidates. Candidates are compared value by value, and a pair is
dropped as soon as the probability that it reaches the threshold, given the
values seen so far, falls below a tolerance. Clusters of texts that survive are
then compared exactly by their sequences.

Large groups never meet in one task. A group is dealt into parts of a bounded
size, and each pair of parts is compared by itself. Tasks return counts of
links and enough links to keep what belongs together connected, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.components import components
from aerostrata.llm.storage import keep_rows, stored
from aerostrata.llm.vocabulary import Remembered

WIDTH = 5
BANDS, ROWS = 24, 5
VALUES = BANDS * ROWS
STEP = 12  # MinHash values compared between two looks at the posterior
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PART_TEXTS = 4096
PART_SEQUENCES = 1_000_000

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32)

_word_hash = Remembered(lambda word: xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")),
                        most=1 << 16)


def sequences(text: str) -> np.ndarray:
    """Hashes of the distinct five-word sequences of a text in lower case. A
    shorter text is one sequence; a text without words has none."""
    words = WORDS.findall(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
    size = min(WIDTH, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:len(hashes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def minhashes(own: np.ndarray, at_once: int = 1 << 10) -> np.ndarray:
    """The least of every hash function over a set of hashes. The functions
    permute the 32-bit numbers, so they need no wider arithmetic."""
    own = own.astype(np.uint32)
    least = np.full(VALUES, np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(own), at_once):
        np.minimum(least, (own[k:k + at_once] * FACTORS + SHIFTS).min(1), out=least)
    return least


@lru_cache(maxsize=8)
def least_agreeing(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For every look, the fewest agreeing values with which a pair may still
    reach the threshold: with fewer, its posterior probability, from an even
    prior over all similarities, is below the tolerance. Values are compared by
    their last byte, which agrees by chance once in 256."""
    grid = (np.arange(2000) + 0.5) / 2000
    chance = np.log(grid + (1 - grid) / 256), np.log((1 - grid) * 255 / 256)
    out = []
    for seen in range(STEP, VALUES + 1, STEP):
        for agreeing in range(seen + 1):
            logs = agreeing * chance[0] + (seen - agreeing) * chance[1]
            weights = np.exp(logs - logs.max())
            if weights[grid >= threshold].sum() >= tolerance * weights.sum():
                break
        out.append(agreeing)
    return tuple(out)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all places that the pairs connect the least of them as their root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _connected(values: np.ndarray, left: np.ndarray, right: np.ndarray, least: tuple[int, ...],
               at_once: int = 128) -> np.ndarray:
    """The root of every row of ``values`` when all left and right rows are
    joined whose agreement never falls below what is asked. A few left rows are
    compared at a time; pairs that are connected already are not looked at again."""
    root = np.arange(len(values))
    for k in range(0, len(left), at_once):
        rows = left[k:k + at_once]
        agree = np.zeros((len(rows), len(right)), np.int16)
        for i in range(STEP):
            agree += values[rows, i, None] == values[right, i]
        a, b = np.nonzero((agree >= least[0]) & (root[rows, None] != root[right]))
        agree, a, b = agree[a, b], rows[a], right[b]
        for look in range(1, len(least)):
            own = slice(look * STEP, (look + 1) * STEP)
            agree = agree + (values[a, own] == values[b, own]).sum(1)
            kept = agree >= least[look]
            a, b, agree = a[kept], b[kept], agree[kept]
        _join(root, a, b)
    return root


def _spanning(root: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """A link from every place to its root, in place of all links found."""
    hung = np.flatnonzero(root != np.arange(len(root)))
    return list(zip(ids[hung].tolist(), ids[root[hung]].tolist()))


def _dealt(members: DataFrame, parts: Column) -> DataFrame:
    """Every member once for each pair of parts that its own part is in."""
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int")
    return (members.withColumn("parts", parts).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other"))


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For every document: ``digest`` (equal for equal sets of sequences),
    ``size``, the MinHash values' last bytes and the bands' hashes."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = sequences(text)
                least = minhashes(own)
                bands = [xxhash.xxh3_64_intdigest(band.tobytes(), k) - (1 << 63)
                         for k, band in enumerate(least.reshape(BANDS, ROWS))]
                rows.append((xxhash.xxh3_128_digest(own.tobytes()), len(own),
                             (least & 255).astype(np.uint8).tobytes(), bands if len(own) else []))
            out = pd.DataFrame(rows, columns=["digest", "size", "bytes", "bands"])
            out.insert(0, "id", batch["id"].to_numpy())
            out.insert(1, "mark", batch["mark"].to_numpy())
            yield out

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), F.md5(text).alias("mark"), text.alias("text"))
            .mapInPandas(run, f"id {kind}, mark string, digest binary, size int, bytes binary, "
                              "bands array<long>"))


def candidate_links(nodes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links that connect all texts whose pairs survive the comparison."""
    least = least_agreeing(threshold, tolerance)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for low, high, members in zip(batch["low"], batch["high"], batch["members"]):
                if len(members) < 2:
                    continue
                members = sorted(members, key=lambda m: m["node"])
                ids = np.array([m["node"] for m in members])
                own = np.array([m["own"] for m in members])
                values = np.frombuffer(b"".join(m["bytes"] for m in members), np.uint8).reshape(-1, VALUES)
                left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
                found += _spanning(_connected(values, left, right, least), ids)
            yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, "band").join(nodes.select("node", "bytes"), "node")
    return (_dealt(members, F.ceil(F.col("n") / PART_TEXTS).cast("int"))
            .groupBy("band", "low", "high")
            .agg(F.collect_list(F.struct("node", "own", "bytes")).alias("members"))
            .select("low", "high", "members").mapInPandas(run, "u long, v long").distinct())


def _likely(rows: DataFrame, mark: str, wanted: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The rows whose ``mark`` may be among the wanted ones, so that most others
    are left out before a shuffle. The wanted marks set bits of a bitmap that has
    the same size (8 MB) for every corpus, in blocks of 32768 bits."""
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    bitmap = wanted.select(place("mark").alias("at")).groupBy(
        F.floor(F.col("at") / 32768).alias("block")).agg(
        F.bitmap_construct_agg(F.col("at") % 32768).alias("bitmap"))
    at = F.col("__at") % 32768
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (at % 8).cast("int")) == 1
    return rows.withColumn("__at", place(mark)).join(
        F.broadcast(bitmap), F.floor(F.col("__at") / 32768) == F.col("block")).where(is_set).drop(
        "__at", "block", "bitmap")


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float,
             at_once: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a left and a right set that reach the threshold, from exact
    intersections, a few left sets at a time."""
    sizes = np.array([len(s) for s in sets])
    every, place, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1  # what only one set has adds to no intersection
    owner = np.repeat(np.arange(len(sets)), sizes)[shared[place]]
    place = (np.cumsum(shared) - 1)[place[shared[place]]]
    every = every[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for k in range(0, len(every), width):
        a, b = np.searchsorted(place, [k, k + width])
        has = np.zeros((len(sets), min(width, len(every) - k)), np.float32)
        has[owner[a:b], place[a:b] - k] = 1
        common += has[left] @ has[right].T
    for k in range(0, len(left), at_once):
        own, shared = left[k:k + at_once], common[k:k + at_once]
        a, b = np.nonzero(shared >= threshold * (sizes[own, None] + sizes[right] - shared) - 1e-6)
        a, b = own[a], right[b]
        yield a[a != b], b[a != b]


def exact_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Exact comparison within clusters. ``texts``: node, cluster, parts, text.
    Rows are either (node, null, its number of links) or (node, linked node, 0);
    ``whole`` tells that the cluster was compared in one task, so that the linked
    node is the least of the node's class."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for low, high, parts, members in zip(*(batch[c] for c in batch)):
                members = sorted({m["node"]: m for m in members}.values(), key=lambda m: m["node"])
                if len(members) < 2:
                    continue
                ids = np.array([m["node"] for m in members])
                own = np.array([m["own"] for m in members])
                left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
                root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
                for a, b in _similar([np.frombuffer(m["set"], np.uint64) for m in members],
                                     left, right, threshold):
                    links += np.bincount(a, minlength=len(ids))
                    if low != high:  # within one part every pair comes up both ways
                        links += np.bincount(b, minlength=len(ids))
                    _join(root, a, b)
                out += [(i, None, n, parts == 1) for i, n in zip(ids.tolist(), links.tolist()) if n]
                out += [(i, j, 0, parts == 1) for i, j in _spanning(root, ids)]
            yield pd.DataFrame(out, columns=["node", "other", "links", "whole"]).astype({"other": "Int64"})

    @F.pandas_udf("binary")
    def as_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sequences(t).tobytes())

    return (_dealt(texts.withColumn("set", as_set("text")).drop("text"), F.col("parts"))
            .groupBy("cluster", "low", "high")
            .agg(F.first("parts").alias("parts"), F.collect_list(F.struct("node", "own", "set")).alias("members"))
            .select("low", "high", "parts", "members")
            .mapInPandas(compare, "node long, other long, links long, whole boolean"))


def _classed(docs: DataFrame, threshold: float, tolerance: float, id_col: str, text_col: str) -> DataFrame:
    """Every document's ``id`` and ``mark`` with its class."""
    rows = stored(sketches(docs, id_col, text_col), "sketches")
    nodes = stored(rows.groupBy("digest").agg(
        F.min(F.struct("id", "mark", "size", "bytes", "bands")).alias("first")).select(
        F.monotonically_increasing_id().alias("node"), "digest", "first.*"), "distinct-texts")
    clusters = components(stored(candidate_links(nodes, threshold, tolerance), "candidates"))
    members = stored(clusters.withColumnRenamed("root", "cluster").join(
        nodes.select("node", "id", "mark", "size"), "node"), "clustered")
    parts = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.sum("size") / PART_SEQUENCES), F.ceil(F.count("*") / PART_TEXTS)).cast("int").alias("parts"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).alias("own_id"), F.md5(text).alias("own_mark"), text.alias("text"))
    texts = members.join(parts, "cluster").join(
        _likely(own, "own_mark", members), F.col("id").eqNullSafe(F.col("own_id")) & (F.col("mark") == F.col("own_mark"))).select(
        "node", "cluster", "parts", "text")
    found = stored(exact_links(texts, threshold), "exact-links")
    links = found.where("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
    joined = found.where("other IS NOT NULL").select(F.col("node").alias("u"), F.col("other").alias("v"), "whole")
    roots = joined.where("whole").select(F.col("u").alias("node"), F.col("v").alias("root"))
    across = joined.where("NOT whole").select("u", "v")
    if not across.isEmpty():
        roots = roots.unionByName(components(across))
    classed = (nodes.select("node", "digest", "id").join(roots, "node", "left").join(links, "node", "left")
               .select("digest", "id", F.coalesce("root", "node").alias("root"),
                       F.coalesce("links", F.lit(0)).cast("long").alias("links")))
    least = classed.groupBy("root").agg(F.min("id").alias("class_id"))
    named = stored(classed.join(least, "root").select("digest", "root", "class_id", "links"), "classes")
    return rows.select("id", "mark", "digest").join(named, "digest")


def near_copies(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` and ``links``.

    Documents have the same class if a chain of texts, each at least
    ``threshold`` similar to the next, connects them; ``class_id`` is the least
    id among them. ``links`` counts the other distinct texts that are similar to
    this one. Similarity is that of the sets of five-word sequences in lower
    case; a text of fewer words is one sequence. Texts without words are alone
    only by their content: they share a class with each other and have no links, and
    so do null texts, which count as empty. An empty table gives no rows.

    A candidate pair is dropped early once the probability that it reaches the
    threshold is below ``tolerance``; 0 compares all candidates exactly.
    """
    return _classed(docs, threshold, tolerance, id_col, text_col).select(
        F.col("id").alias(id_col), "class_id", "links")


def drop_near_copies(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every class, that with the least id, with all its columns."""
    rows = stored(_classed(docs, threshold, tolerance, id_col, text_col).select("id", "mark", "root"), "classed")
    kept = rows.groupBy("root").agg(F.min(F.struct("id", "mark")).alias("k")).select("k.*")
    return keep_rows(docs, rows, kept, id_col, text_col)
