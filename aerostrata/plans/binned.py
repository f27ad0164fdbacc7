"""Altitude-binned mean profiles and their variability.

Each job reads the sample table once, deduplicates repeated exports with a
map-side-combined aggregate, assigns right-closed altitude bins and reduces to
one row per bin. Bin tables are bounded by their axis, so joins back to the
samples broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.binning import BinAxis, assign_bins
from aerostrata.functions.timeutil import utc_month, utc_year
from aerostrata.operators.binned import (bin_means_join, bin_profile_stats as
                                         profile_stats, dense_bins,
                                         direction_difference, temp_stats,
                                         variability, with_bin, with_mid)
from aerostrata.operators.clusters import cluster_profiles
from aerostrata.operators.ordering import exact_median, exact_medians
from aerostrata.operators.profiles import with_buoyancy
from aerostrata.operators.robust import sigma_clip
from aerostrata.operators.rolling import rolling_window_stats
from aerostrata.plans.axes import ALT_1KM, ALT_2KM, ALT_3KM, ALT_5KM
from aerostrata.session import work_dir
from aerostrata.sources.sinks import materialised, write_stats_csv
from aerostrata.sources.tables import distinct_samples, raw_samples, read_table, samples

STAT_COLUMNS = ["bin", "bin_mid", "alt_mean", "temp_mean", "temp_std", "temp_count"]


def bin_profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean altitude, mean temperature, deviation and count per 2 km bin."""
    return profile_stats(samples(spark, data_dir), ALT_2KM)


def dense_bin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bin statistics for every declared 2 km bin, empty ones included."""
    stats = profile_stats(samples(spark, data_dir), ALT_2KM)
    return dense_bins(stats, ALT_2KM, spark).select(*STAT_COLUMNS)


def assign_altitude_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with its 3 km bin index, bounds and midpoint."""
    s = samples(spark, data_dir).select("orbit", "inout", "level", "alt_temp")
    return assign_bins(s, ALT_3KM, "alt_temp", "bin")


def bin_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative deviation and standard error of the mean per 3 km bin."""
    binned = with_bin(samples(spark, data_dir), ALT_3KM)
    stats = with_mid(binned.groupBy("bin").agg(*temp_stats()), ALT_3KM)
    stats = stats.where(F.col("temp_count") > 0)
    return variability(stats).select("bin", "bin_mid", "temp_mean", "temp_std", "temp_count",
                                     "rel_std", "std_err", "rel_err")


def direction_difference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound minus outbound mean temperature per 2 km bin."""
    return direction_difference(samples(spark, data_dir), ALT_2KM)


def bin_median_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, count, least and greatest temperature per 2 km bin."""
    binned = materialised(with_bin(samples(spark, data_dir), ALT_2KM).where(
        F.col("temp").isNotNull()).select("bin", "temp"), "binned-temperatures")
    stats = binned.groupBy("bin").agg(F.count("temp").alias("temp_count"),
                                      F.min("temp").alias("temp_min"),
                                      F.max("temp").alias("temp_max"))
    med = exact_median(binned, ["bin"], "temp", "temp_median")
    out = with_mid(stats.join(med, "bin"), ALT_2KM)
    return out.select("bin", "bin_mid", "temp_median", "temp_count", "temp_min", "temp_max")


def approx_bin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile temperature per 2 km bin from a
    mergeable quantile sketch (relative rank error 1e-4)."""
    binned = with_bin(samples(spark, data_dir), ALT_2KM).where(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.1, 0.5, 0.9], 10000)
    stats = binned.groupBy("bin").agg(F.count("temp").alias("temp_count"), q.alias("_q"))
    return with_mid(stats, ALT_2KM).select(
        "bin", "bin_mid", "temp_count", F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def summarise(buoy: DataFrame, axes: dict[str, BinAxis]) -> DataFrame:
    """Bin summaries over samples carrying n2: means, exact medians, deviations,
    count and unstable fraction per bin of every column in ``axes`` (``binby``).

    The samples are worked out once and written with their bins; a sample then
    counts in one bin of every column."""
    measures = ["alt_temp", "temp", "n2"]
    bins = {f"bin{k}": axis.index(F.col(column)) for k, (column, axis) in enumerate(axes.items())}
    samples = materialised(buoy.select(*measures, *(bin_.alias(name) for name, bin_ in bins.items()))
                           .where(F.coalesce(*bins).isNotNull()), "binned-samples")
    binned = samples.select(*measures, F.inline(F.array(*(
        F.struct(F.lit(column).alias("binby"), F.col(name).alias("bin")) for column, name in zip(axes, bins)))))
    binned = binned.where(F.col("bin").isNotNull())
    keys = ["binby", "bin"]
    stats = binned.groupBy(*keys).agg(
        F.count("temp").alias("count"),
        F.avg("alt_temp").alias("alt_mean"), F.stddev_samp("alt_temp").alias("alt_std"),
        F.avg("temp").alias("temp_mean"), F.stddev_samp("temp").alias("temp_std"),
        F.avg("n2").alias("n2_mean"), F.stddev_samp("n2").alias("n2_std"),
        F.count_if(F.col("n2") < 0).alias("_unstable"))
    meds = exact_medians(binned, keys, {"alt_med": "alt_temp", "temp_med": "temp", "n2_med": "n2"})
    mid = F.coalesce(*(F.when(F.col("binby") == column, axis.mid(F.col("bin"))) for column, axis in axes.items()))
    return stats.join(meds, keys, "left").select(
        "binby", mid.alias("bin_mid"), "count", "alt_mean", "alt_med", "alt_std", "temp_mean",
        "temp_med", "temp_std", "n2_mean", "n2_med", "n2_std",
        F.try_divide(F.col("_unstable").cast("double"), F.col("count").cast("double")).alias("frac_unstab"))


def bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 1 km bin over all profiles: statistics of altitude, temperature and
    N^2 (altitude-dependent gravity) with the unstable fraction."""
    buoy = with_buoyancy(samples(spark, data_dir), constant_g=False)
    return summarise(buoy, {"alt_temp": ALT_1KM}).drop("binby")


def unstable_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of samples with negative N^2 per 1 km bin."""
    binned = with_bin(with_buoyancy(samples(spark, data_dir), constant_g=False), ALT_1KM)
    stats = binned.groupBy("bin").agg(F.count_if(F.col("n2") < 0).alias("unstable"),
                                      F.count("temp").alias("with_temp"))
    stats = with_mid(stats, ALT_1KM)
    return stats.select("bin_mid", "unstable", "with_temp",
                        F.try_divide(F.col("unstable").cast("double"),
                                     F.col("with_temp").cast("double")).alias("frac"))


def stability_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      n_profiles: int = 30) -> DataFrame:
    """Stability summary of the first outbound profiles of orbits 700-899.

    N^2 uses constant gravity; bins are 1 km, kept with more than ten
    temperatures and a midpoint below 180 km. The summary is saved as CSV
    with a header, ordered by bin_mid, and returned as read back.
    """
    s = samples(spark, data_dir).where(
        (F.col("inout") == F.lit("o")) & F.col("orbit").between(700, 899))
    first = (s.select("orbit").distinct().orderBy("orbit").limit(n_profiles))
    chosen = s.join(F.broadcast(first), "orbit", "left_semi")
    buoy = with_buoyancy(chosen, variable_g=False).withColumn("n2", F.col("n2_const"))
    summary = summarise(buoy, {"alt_temp": ALT_1KM}).drop("binby").where(
        (F.col("count") > 10) & (F.col("bin_mid") < 180))
    path = out_dir or work_dir(spark, "stability_profile")
    write_stats_csv(summary, path, "bin_mid")
    return spark.read.schema(summary.schema).option("header", True).csv(path)


def orbit_window_profile(spark: SparkSession, data_dir: str, center: int = 1700,
                         n_orbits: int = 50) -> DataFrame:
    """Inbound 3 km profile over the orbits around ``center`` with relative
    variability; bins need more than five temperatures."""
    half = n_orbits // 2
    s = samples(spark, data_dir).where(
        (F.col("inout") == F.lit("i")) & (F.col("orbit") > center - half)
        & (F.col("orbit") < center + half))
    stats = profile_stats(s, ALT_3KM).where(F.col("temp_count") > 5)
    return stats.select("bin", F.col("bin_mid").alias("alt_temp_bin"), "alt_mean", "temp_mean",
                        "temp_std", "temp_count",
                        F.try_divide(F.col("temp_std"), F.col("temp_mean")).alias("temp_rel_std"))


def first_orbits_profile(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """Inbound 2 km profile over the ``width`` orbit numbers starting at the
    earliest inbound orbit; bins need at least ten temperatures."""
    s = samples(spark, data_dir).where(F.col("inout") == F.lit("i"))
    first = raw_samples(spark, data_dir).where(F.col("inout") == F.lit("i")).agg(
        F.min("orbit")).scalar()
    s = s.where((F.col("orbit") >= first) & (F.col("orbit") < first + F.lit(width)))
    binned = with_bin(s, ALT_2KM)
    stats = with_mid(binned.groupBy("bin").agg(*temp_stats()), ALT_2KM)
    return stats.where(F.col("temp_count") >= 10).select(
        "bin", "bin_mid", "temp_mean", "temp_std", "temp_count")


def rolling_orbit_stats(spark: SparkSession, data_dir: str, n_anchors: int = 50,
                        width: int = 20, min_count: int = 10) -> DataFrame:
    """Moving ``width``-orbit window statistics per 2 km bin for each of the
    first ``n_anchors`` inbound orbits."""
    s = samples(spark, data_dir).where(F.col("inout") == F.lit("i"))
    anchors = (s.select(F.col("orbit").alias("anchor_orbit")).distinct()
               .orderBy("anchor_orbit").limit(n_anchors))
    last = anchors.agg(F.max("anchor_orbit")).scalar()
    binned = with_bin(s.where(F.col("orbit") < last + F.lit(width)), ALT_2KM).select("orbit", "bin", "temp")
    stats = rolling_window_stats(binned, F.broadcast(anchors), width, min_count=min_count)
    return with_mid(stats, ALT_2KM).select("anchor_orbit", "bin", "bin_mid", "temp_mean",
                                           "temp_std", "temp_count")


def rolling_orbit_stats_all(spark: SparkSession, data_dir: str, width: int = 20,
                            min_count: int = 10) -> DataFrame:
    """Moving-window statistics anchored at every observed orbit of each
    direction, across the whole mission."""
    s = samples(spark, data_dir)
    anchors = s.select("inout", F.col("orbit").alias("anchor_orbit")).distinct()
    binned = with_bin(s, ALT_2KM).select("inout", "orbit", "bin", "temp")
    stats = rolling_window_stats(binned, anchors, width, group=["inout"], min_count=min_count)
    return with_mid(stats, ALT_2KM).select("inout", "anchor_orbit", "bin", "bin_mid",
                                           "temp_mean", "temp_std", "temp_count")


def relative_perturbation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's departure from its 1 km bin mean, relative to the mean."""
    j = bin_means_join(samples(spark, data_dir), ALT_1KM).where(F.col("temp").isNotNull())
    return j.select("orbit", "inout", "level", "bin_mid", "temp", "bin_mean",
                    F.try_divide(F.col("temp") - F.col("bin_mean"), F.col("bin_mean")).alias("pert"))


def profile_anomalies(spark: SparkSession, data_dir: str, nsigma: float = 3.0) -> DataFrame:
    """Samples more than ``nsigma`` deviations from their 2 km bin mean."""
    j = bin_means_join(samples(spark, data_dir), ALT_2KM, with_std=True)
    dev = F.col("temp") - F.col("bin_mean")
    out = j.where(F.col("temp").isNotNull() & (F.col("bin_std") > 0)
                  & (F.abs(dev) > F.lit(nsigma) * F.col("bin_std")))
    return out.select("orbit", "inout", "level", "alt_temp", "temp", "bin_mid", "bin_mean",
                      "bin_std", (dev / F.col("bin_std")).alias("z"))


def sigma_clipped_bin_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust mean per 2 km bin by iterative three-sigma clipping."""
    binned = with_bin(samples(spark, data_dir), ALT_2KM).select("bin", "temp")
    clipped = sigma_clip(binned, ["bin"], "temp")
    return with_mid(clipped, ALT_2KM).select("bin", "bin_mid", "clipped_mean", "clipped_std",
                                             "kept", "removed", "rounds")


def campaign_profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5 km profile per observing campaign from the orbit table."""
    orbits = read_table(spark, data_dir, "orbits").select(
        F.col("orbit").cast("int").alias("orbit"), "campaign")
    s = samples(spark, data_dir).join(orbits, "orbit", "left")
    binned = with_bin(s, ALT_5KM)
    prof = F.when(F.col("temp").isNotNull(), F.struct("orbit", "inout"))
    stats = binned.groupBy("campaign", "bin").agg(
        *temp_stats(), F.count_distinct(prof).alias("profiles"))
    stats = with_mid(stats.where(F.col("temp_count") > 0), ALT_5KM)
    return stats.select("campaign", "bin", "bin_mid", "temp_mean", "temp_std", "temp_count",
                        "profiles")


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5 km profile for every calendar month (UTC) of the mission."""
    s = distinct_samples(raw_samples(spark, data_dir).where(F.col("datetime").isNotNull()))
    s = s.withColumns({"year": utc_year("datetime"), "month": utc_month("datetime")})
    binned = with_bin(s, ALT_5KM)
    stats = binned.groupBy("year", "month", "bin").agg(*temp_stats())
    stats = with_mid(stats.where(F.col("temp_count") > 0), ALT_5KM)
    return stats.select(F.col("year").cast("int"), F.col("month").cast("int"), "bin", "bin_mid",
                        "temp_mean", "temp_std", "temp_count")


def profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Recurring shapes of 5 km binned mean temperature profiles (k-means)."""
    return cluster_profiles(samples(spark, data_dir), ALT_5KM, k=k)
