"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it
    back. Later steps depend on files that every executor can reach, so a lost
    executor never forces the steps before to run again, and values that hang
    on the partitioning (row numbers) stay as they were written."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, every: DataFrame, kept: DataFrame, id_col: str,
              text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``id`` and ``mark``, the MD5 of
    the text (null: empty), with all their columns. ``every`` names all rows; if
    some of them have equal names, one row of each name is returned."""
    own_id, own_mark = "__own_id", "__own_mark"
    marked = docs.withColumns({own_id: F.col(id_col),
                               own_mark: F.md5(F.coalesce(F.col(text_col), F.lit("")))})
    out = marked.join(kept, F.col(own_id).eqNullSafe(kept["id"]) & (F.col(own_mark) == kept["mark"]),
                      "left_semi")
    if not every.groupBy("id", "mark").count().where("count > 1").isEmpty():
        out = out.dropDuplicates([own_id, own_mark])
    return out.drop(own_id, own_mark)
