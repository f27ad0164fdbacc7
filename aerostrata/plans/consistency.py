"""Independent checks of the sample table, before results are drawn from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.physics import gravity
from aerostrata.plans.archive import profile_files, winning_file_rows
from aerostrata.schema import PROFILE_KEY, SAMPLE_KEY, SAMPLE_VALUES
from aerostrata.sources.tables import clean_samples, samples

BOLTZMANN = 1.38064852e-23  # J/K
CARBON_DIOXIDE = 44 * 1.660539040e-27  # mass of a molecule, kg


def audit(table: DataFrame, archive: DataFrame) -> DataFrame:
    """Every profile of two sample tables, with the number of levels that differ.

    Both have one row per sample with NaN as NULL. ``status`` is ``missing`` without
    levels in ``table``, ``extra`` without any in ``archive``, else ``equal`` or
    ``differs``. Numbers compare exactly."""
    side = lambda df, name: df.select(*SAMPLE_KEY, F.struct(*SAMPLE_VALUES).alias(name))
    both = side(table, "a").join(side(archive, "b"), SAMPLE_KEY, "full")
    same = reduce(lambda x, y: x & y, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SAMPLE_VALUES))
    levels = both.groupBy(*PROFILE_KEY).agg(
        F.count("a").alias("table_levels"), F.count("b").alias("archive_levels"),
        F.count_if(F.col("a").isNull() | F.col("b").isNull() | ~same).alias("differing"),
        F.max(F.abs(F.col("a.temp") - F.col("b.temp"))).alias("max_temp_change"))
    status = (F.when(F.col("table_levels") == 0, "missing").when(F.col("archive_levels") == 0, "extra")
              .when(F.col("differing") == 0, "equal").otherwise("differs"))
    return levels.select(*PROFILE_KEY, status.alias("status"), "table_levels", "archive_levels", "differing",
                         "max_temp_change")


def sample_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample table against the winning file of every profile in the archive."""
    return audit(samples(spark, data_dir), clean_samples(winning_file_rows(profile_files(spark, data_dir))))


def hydrostatic_temperature(samples: DataFrame, mass: float = CARBON_DIOXIDE,
                            top_temperature: float = 200.0) -> DataFrame:
    """Temperatures that follow from each density profile by hydrostatic balance,
    beside those reported.

    The highest sample is given ``top_temperature``; below, the pressure is the weight
    of the gas above, whose density times gravity is exponential between neighbours.
    ``mass`` is that of a molecule in kg. ``samples``: distinct samples with NaN as
    NULL; values at the same altitude count as their mean. ``temp_reported`` lies on
    the straight line between the nearest temperature samples, NULL outside them.
    """
    up = Window.partitionBy(*PROFILE_KEY).orderBy("alt_den")
    above = Window.partitionBy(*PROFILE_KEY).orderBy(F.desc("alt_den")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    density = samples.where("alt_den IS NOT NULL AND density > 0").groupBy(*PROFILE_KEY, "alt_den").agg(
        F.avg("density").alias("d"))
    weight = density.withColumn("w", F.col("d") * gravity(F.col("alt_den") * 1000))
    layer = weight.withColumns({"dz": (F.lead("alt_den").over(up) - F.col("alt_den")) * 1000,
                                "log": F.log(F.lead("w").over(up) / F.col("w"))})
    # (e^x - 1) / x, which is 1 for equal ends
    mean = F.when(F.col("log") == 0, F.col("w")).otherwise(F.col("w") * F.expm1("log") / F.col("log"))
    layer = layer.withColumn("pressure", F.coalesce(F.col("dz") * mean, F.lit(0.0)))
    derived = layer.select(*PROFILE_KEY, F.col("alt_den").alias("alt"), (
        (top_temperature * F.first("d").over(above) + mass / BOLTZMANN * F.sum("pressure").over(above))
        / F.col("d")).alias("temp_den"))

    reported = samples.where("alt_temp IS NOT NULL AND temp IS NOT NULL").groupBy(
        *PROFILE_KEY, F.col("alt_temp").alias("alt")).agg(F.avg("temp").alias("temp"))
    point = F.when(F.col("temp").isNotNull(), F.struct("alt", "temp"))
    order = Window.partitionBy(*PROFILE_KEY).orderBy("alt")
    joined = derived.join(reported, [*PROFILE_KEY, "alt"], "full").withColumns({
        "low": F.last(point, True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "high": F.first(point, True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))})
    share = (F.col("alt") - F.col("low.alt")) / (F.col("high.alt") - F.col("low.alt"))
    line = F.when(F.col("temp").isNotNull(), F.col("temp")).when(
        F.col("high.alt") > F.col("low.alt"), F.col("low.temp") + share * (F.col("high.temp") - F.col("low.temp")))
    return joined.where("temp_den IS NOT NULL").select(
        *PROFILE_KEY, F.col("alt").alias("alt_den"), "temp_den", line.alias("temp_reported"))


def temperature_from_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived and reported temperatures of every density profile."""
    return hydrostatic_temperature(samples(spark, data_dir))
