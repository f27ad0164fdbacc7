"""Readers for the Parquet tables of a data folder.

The sample table is an appended archive: whole profiles were exported more
than once, so rows with equal (orbit, inout, level) are copies. Every analysis
starts from ``distinct_samples``, which keeps one row per sample. It is an
aggregate on the sample key, so Spark combines copies map-side before the
shuffle and a heavily repeated profile never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.cleaning import nan_to_null
from aerostrata.schema import SAMPLE_KEY, SAMPLE_VALUES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def clean_samples(df: DataFrame) -> DataFrame:
    """Canonical column order and types, NaN as NULL in every double."""
    cols = [F.col("orbit").cast("int").alias("orbit"),
            F.col("inout"),
            F.col("level").cast("int").alias("level")]
    cols += [nan_to_null(F.col(c).cast("double")).alias(c) for c in SAMPLE_VALUES]
    cols += [F.col("datetime")]
    return df.select(*cols)


def distinct_samples(df: DataFrame) -> DataFrame:
    """One row per (orbit, inout, level) of a cleaned sample table."""
    return df.dropDuplicates(SAMPLE_KEY)


def raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of profile_samples, cleaned but with repeats kept."""
    return clean_samples(read_table(spark, data_dir, "profile_samples"))


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, cleaned sample table of a data folder."""
    return distinct_samples(raw_samples(spark, data_dir))
