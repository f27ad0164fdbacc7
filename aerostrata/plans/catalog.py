"""Table-level jobs over the sample table: deduplication, extents, keys,
ordering, coverage, calendar counts and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.timeutil import utc_month, utc_month_range, utc_year
from aerostrata.operators.ordering import sorted_with_ids, with_global_positions
from aerostrata.schema import SAMPLE_COLUMNS, SAMPLE_KEY
from aerostrata.session import work_dir
from aerostrata.sources.sinks import read_samples_csv, write_samples_csv
from aerostrata.sources.tables import distinct_samples, raw_samples, read_table, samples


def column_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest orbit, altitude, pressure, temperature and time."""
    s = raw_samples(spark, data_dir)
    pairs = [("orbit", "orbit"), ("alt_temp", "alt"), ("pressure", "pressure"),
             ("temp", "temp"), ("datetime", "time")]
    aggs = []
    for col, name in pairs:
        aggs += [F.min(col).alias(f"{name}_min"), F.max(col).alias(f"{name}_max")]
    return s.agg(*aggs)


def deduplicated(raw: DataFrame) -> DataFrame:
    """One row per sample key with its values and the number of copies."""
    others = [c for c in SAMPLE_COLUMNS if c not in SAMPLE_KEY]
    return raw.groupBy(*SAMPLE_KEY).agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))


def deduplicate_samples(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated sample table (ordered by key) and return it
    read back, with the number of copies each sample had."""
    path = out_dir or work_dir(spark, "deduplicated_samples")
    out = deduplicated(raw_samples(spark, data_dir))
    out.orderBy(*SAMPLE_KEY).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*SAMPLE_COLUMNS, "copies")


def distinct_orbits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orbits and whether each has inbound and outbound samples."""
    s = read_table(spark, data_dir, "profile_samples").select("orbit", "inout")
    return s.groupBy("orbit").agg(
        F.bool_or(F.col("inout") == F.lit("i")).alias("has_in"),
        F.bool_or(F.col("inout") == F.lit("o")).alias("has_out")).select(
        F.col("orbit").cast("int"), F.coalesce("has_in", F.lit(False)).alias("has_in"),
        F.coalesce("has_out", F.lit(False)).alias("has_out"))


def first_n_orbits(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n smallest distinct inbound orbits with their rank."""
    s = read_table(spark, data_dir, "profile_samples").where(F.col("inout") == F.lit("i"))
    first = s.select(F.col("orbit").cast("int")).distinct().orderBy("orbit").limit(n)
    return first.withColumn("rank", F.row_number().over(Window.orderBy("orbit")).cast("int"))


def first_n_profiles(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The first n profiles in key order with their distinct level counts."""
    table = read_table(spark, data_dir, "profile_samples").select("orbit", "inout", "level")
    chosen = table.select("orbit", "inout").distinct().orderBy("orbit", "inout").limit(n)
    first = table.join(F.broadcast(chosen), ["orbit", "inout"], "left_semi").groupBy(
        "orbit", "inout").agg(F.count_distinct("level").alias("samples"))
    return first.select(
        F.col("orbit").cast("int"), "inout",
        F.row_number().over(Window.orderBy("orbit", "inout")).cast("int").alias("rank"),
        "samples")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n samples in key order: their keys are found first, so only
    those rows' copies are merged."""
    raw = raw_samples(spark, data_dir)
    first = raw.select(*SAMPLE_KEY).distinct().orderBy(*SAMPLE_KEY).limit(n)
    rows = raw.join(F.broadcast(first), SAMPLE_KEY, "left_semi")
    return distinct_samples(rows).orderBy(*SAMPLE_KEY).limit(n)


def sort_order() -> list:
    """Orbit, then altitude with missing altitudes last, direction and level."""
    return [F.col("orbit").asc(), F.col("alt_temp").asc_nulls_last(),
            F.col("inout").asc(), F.col("level").asc()]


def sort_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sample table range-partitioned and sorted by orbit, then
    altitude (missing last), direction and level, and number the rows.

    Each row keeps the id it received right after the sort; positions are
    derived from per-partition counts, so no step orders everything in one task.
    """
    path = out_dir or work_dir(spark, "sorted_samples")
    sorted_with_ids(samples(spark, data_dir), sort_order()).write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    return with_global_positions(written, "seq", "pos").select("pos", *SAMPLE_COLUMNS)


def orbit_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed orbits without profiles and profiled orbits missing from the list."""
    listed = read_table(spark, data_dir, "orbits").select(F.col("orbit").cast("long")).distinct()
    profiled = read_table(spark, data_dir, "profile_samples").select(
        F.col("orbit").cast("long")).distinct()
    no_profile = listed.join(profiled, "orbit", "left_anti").withColumn("kind", F.lit("no_profile"))
    no_row = profiled.join(listed, "orbit", "left_anti").withColumn("kind", F.lit("no_orbit_row"))
    return no_profile.unionByName(no_row)


def sampling_coverage(spark: SparkSession, data_dir: str, year: int = 2015,
                      month: int = 2) -> DataFrame:
    """Local time and latitude of every sample of one UTC calendar month.

    The month is a half-open timestamp range, so the filter reaches the
    Parquet scan as pushed predicates.
    """
    start, end = utc_month_range(year, month)
    # Copies of a sample are identical, so filtering before deduplication
    # keeps the same samples and lets the predicate reach the scan.
    raw = raw_samples(spark, data_dir).where(
        (F.col("datetime") >= start) & (F.col("datetime") < end))
    return distinct_samples(raw).select("orbit", "inout", "level", "lst", "lat")


def monthly_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, profiles and missing temperatures per month and direction."""
    s = distinct_samples(raw_samples(spark, data_dir).where(F.col("datetime").isNotNull()))
    s = s.withColumns({"year": utc_year("datetime"), "month": utc_month("datetime")})
    return s.groupBy("year", "month", "inout").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("orbit").alias("profiles"),
        F.count_if(F.col("alt_temp").isNotNull() & F.col("temp").isNull()).alias("temp_missing"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "inout", "samples",
             "profiles", "temp_missing")


def approx_profiles_per_month(spark: SparkSession, data_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct profiles per UTC calendar month.

    Works on raw rows: repeated exports hash to the same value and leave the
    sketch unchanged, so no deduplication shuffle is needed.
    """
    s = read_table(spark, data_dir, "profile_samples").where(F.col("datetime").isNotNull())
    return s.groupBy(utc_year("datetime").alias("year"), utc_month("datetime").alias("month")).agg(
        F.approx_count_distinct(F.xxhash64("orbit", "inout"), rsd).alias("profiles_approx")
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "profiles_approx")


def export_sample_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated samples as CSV with a header, ordered by orbit,
    direction and level across files, and return the files read back."""
    path = out_dir or work_dir(spark, "sample_csv")
    write_samples_csv(samples(spark, data_dir), path, order=list(SAMPLE_KEY))
    return read_samples_csv(spark, path)
