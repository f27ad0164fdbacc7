"""Loading exported sample CSV lines into the typed table.

The lines are parsed with built-in expressions in one pass; valid rows and
quarantined lines are written side by side, and the per-file validation
record counts each kind of line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostrata.schema import CSV_COLUMNS, CSV_SCHEMA, SAMPLE_COLUMNS
from aerostrata.session import work_dir
from aerostrata.sources.csv_lines import classify_lines, typed_rows
from aerostrata.sources.tables import raw_samples, read_table

LOADED_COLUMNS = ["file_name", "line_no", *CSV_COLUMNS]
LOAD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    *CSV_SCHEMA.fields, T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()), T.StructField("kind", T.StringType())])


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def parsed_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid data lines of the exported CSV files, typed (nothing written)."""
    return typed_rows(classify_lines(csv_lines(spark, data_dir)))


def load_sample_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse CSV lines with the declared schema and write, in one pass, the
    typed rows (``{out}/kind=data``) and the quarantined lines with file, line
    number, reason and text (``{out}/kind=bad``); return the typed table."""
    path = out_dir or work_dir(spark, "csv_load")
    classified = classify_lines(csv_lines(spark, data_dir)).where(
        F.col("kind").isin("data", "bad"))
    out = classified.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), *CSV_COLUMNS, "reason",
        F.when(F.col("kind") == F.lit("bad"), F.col("line")).alias("line"), "kind")
    out.write.mode("errorifexists").partitionBy("kind").parquet(path)
    return _loaded(spark, path, "data").select(*LOADED_COLUMNS)


def _loaded(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """One kind of a load's lines; no rows if the export had none."""
    return spark.read.schema(LOAD_SCHEMA).parquet(out_dir).where(F.col("kind") == F.lit(kind))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines a load put aside, with file, line number and reason."""
    return _loaded(spark, out_dir, "bad").select("file_name", "line_no", "reason", "line")


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: header, blank, valid and rejected line counts."""
    classified = classify_lines(csv_lines(spark, data_dir))
    kind = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == F.lit("header")).alias("header_lines"),
        F.count_if(kind == F.lit("blank")).alias("blank_lines"),
        F.count_if(kind == F.lit("data")).alias("good_lines"),
        F.count_if(kind == F.lit("bad")).alias("bad_lines"))


UNION_COLUMNS = ["source", *SAMPLE_COLUMNS]


def union_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sample-table rows followed by all valid CSV rows, matched by name;
    CSV rows have no level. Repeats are kept."""
    table = raw_samples(spark, data_dir).withColumn("source", F.lit("samples"))
    csv = parsed_csv_rows(spark, data_dir).drop("file_name", "line_no").withColumn(
        "source", F.lit("csv"))
    return table.unionByName(csv, allowMissingColumns=True).select(*UNION_COLUMNS)
