"""From undecoded profile files to the decoded-file table and the climatology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.functions.batches import small_batches
from aerostrata.plans.archive import winning_file_rows
from aerostrata.plans.axes import LON_10
from aerostrata.plans.climatology import altitude_grid
from aerostrata.schema import SAMPLE_COLUMNS
from aerostrata.session import work_dir
from aerostrata.sources.archive_files import (Decoder, decode_json, decode_profile_files,
                                              select_files)
from aerostrata.sources.sample_table import read_sample_table, write_sample_table
from aerostrata.sources.tables import read_table


def decode_archive_files(spark: SparkSession, data_dir: str, version: int = 1,
                         revision: int | None = 0, name_glob: str = "*",
                         decoder: Decoder = decode_json, out_dir: str | None = None) -> DataFrame:
    """Decode the raw files of one archive (``revision`` None: of all revisions)
    into the decoded-file table, written to ``out_dir``. A broken file keeps its
    row, with every array NULL."""
    chosen = select_files(read_table(spark, data_dir, "raw_profile_files"), version, revision, name_glob)
    path = out_dir or work_dir(spark, "decoded_files")
    with small_batches(spark):  # or each Python worker would hold up to 64 MB of contents
        decode_profile_files(chosen, decoder).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rebuild_climatology(spark: SparkSession, data_dir: str, decoder: Decoder = decode_json,
                        out_dir: str | None = None) -> DataFrame:
    """Longitude by altitude climatology straight from the raw files: decode all
    revisions, keep each profile's latest, write the sample table and grid it."""
    files = decode_archive_files(spark, data_dir, revision=None, decoder=decoder)
    path = out_dir or work_dir(spark, "rebuilt_samples")
    write_sample_table(winning_file_rows(files).select(*SAMPLE_COLUMNS), path)
    return altitude_grid(read_sample_table(spark, path), "lon", LON_10)
