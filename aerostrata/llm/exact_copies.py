"""Exact duplicates by naming blocks.

Every text is cut into blocks of a fixed size. Distinct blocks are sorted and
numbered; then neighbouring numbers are paired and the distinct pairs numbered
in turn, until each text is left with one number. Equal texts get the same
number and different texts different ones.

Block contents are shuffled once, after equal ones have been merged where they
were read. A 128-bit mark carries the numbers back to the texts. It decides
nothing: it is used only after a count has shown that no two distinct blocks
share it, and replaced by one with another seed otherwise.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.storage import keep_rows, stored

NO_RIGHT = -1  # stands beside the last number of an odd row of numbers


def salted_mark(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"),
                    F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where functions of
    array elements refer to it."""
    return F.transform(F.array(value), use)[0]


def _blocks(text: Column, size: int) -> Column:
    """The blocks of a binary text in order; an empty text has one empty block."""
    last = F.greatest(F.ceil(F.octet_length(text) / size).cast("int"), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0), last),
                       lambda k: F.substring(text, k * size + 1, F.lit(size)))


def _normalised(text_col: str) -> Column:
    return F.translate(F.coalesce(F.col(text_col), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase).cast("binary")


def _numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def name_blocks(docs: DataFrame, text_col: str, block_size: int,
                mark=salted_mark) -> tuple[DataFrame, int]:
    """A number for every distinct block, with the block's mark, and the seed
    under which no two of them share a mark."""
    blocks = docs.select(F.explode(_with(
        _normalised(text_col), lambda t: _blocks(t, block_size))).alias("block")).distinct()
    for seed in count():
        names = stored(_numbered(blocks, "block").select(
            mark(F.col("block"), seed).alias("mark"), "name"), "block-names")
        if names.groupBy("mark").count().where("count > 1").isEmpty():
            return names, seed


def name_texts(docs: DataFrame, id_col: str, text_col: str, block_size: int = 4096,
               mark=salted_mark) -> tuple[DataFrame, DataFrame]:
    """The rows (``row``, ``id``, ``mark``, ``text_sha256``) and their texts' identities
    (``row``, ``blocks``, ``name``): texts are equal exactly if the number of
    blocks and the name agree."""
    names, seed = name_blocks(docs, text_col, block_size, mark)
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("mark"),
        _with(_normalised(text_col), lambda t: F.struct(
            F.sha2(t, 256).alias("sha"),
            F.transform(_blocks(t, block_size), lambda b: mark(b, seed)).alias("marks"))).alias("t"))
        .select("row", "id", "mark", F.col("t.sha").alias("text_sha256"), F.col("t.marks").alias("marks")),
        "texts")
    level = (rows.select("row", F.size("marks").alias("blocks"), F.posexplode("marks").alias("pos", "mark"))
             .join(names, "mark").select("row", "blocks", "pos", "name"))
    longest = rows.agg(F.max(F.size("marks"))).first()[0] or 1
    done = [level.where("blocks = 1").select("row", "blocks", "name")]
    level = level.where("blocks > 1")
    reach = 1  # blocks that one number stands for
    while reach < longest:
        reach *= 2
        side = F.col("pos") % 2
        pairs = stored(level.groupBy("row", "blocks", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(NO_RIGHT)).alias("right")),
            "pairs")
        numbers = stored(_numbered(pairs.select("left", "right").distinct(), "left", "right"),
                         "pair-names")
        level = pairs.join(numbers, ["left", "right"]).select("row", "blocks", "pos", "name")
        done.append(level.where(F.col("blocks") <= reach).select("row", "blocks", "name"))
        level = level.where(F.col("blocks") > reach)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return rows.drop("marks"), out


def _grouped(docs: DataFrame, id_col: str, text_col: str, block_size: int, mark) -> DataFrame:
    rows, names = name_texts(docs, id_col, text_col, block_size, mark)
    named = stored(rows.join(names, "row"), "named")
    groups = stored(named.groupBy("blocks", "name").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("id", "row")).alias("keep")), "groups")
    return named.join(groups, ["blocks", "name"]).withColumn("kept", F.col("row") == F.col("keep.row"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_size: int = 4096, mark=salted_mark) -> DataFrame:
    """Which row stays of every group of equal texts: the one with the largest id.

    Texts are equal if they agree after lower-casing A-Z. Returns one row per
    input row: the id, ``keep_id``, ``group_size``, ``kept`` and the normalised
    text's ``text_sha256``. A null text counts as empty, and empty texts are
    equal. Of repeated rows with the same largest id exactly one is kept; a null
    id stays only if its group has no other. An empty table gives no rows.
    """
    return _grouped(docs, id_col, text_col, block_size, mark).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size", "kept", "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``exact_copies`` keeps, with all their columns."""
    rows = stored(_grouped(docs, id_col, text_col, 4096, salted_mark).select("id", "mark", "kept"), "kept")
    return keep_rows(docs, rows, rows.where("kept"), id_col, text_col)
