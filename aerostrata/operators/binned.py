"""Statistics of samples grouped by a bin of one column.

Every statistic here is a single ``groupBy(...).agg(...)``: Spark computes
partial aggregates map-side, so only one small record per (task, group)
crosses the shuffle however many samples share a bin. Groups are keyed by the
integer bin index; midpoints are attached after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.binning import BinAxis


def temp_stats(temp: str = "temp", prefix: str = "temp") -> list[Column]:
    """Mean, sample deviation (NULL below two values) and count of non-NULL values."""
    return [F.avg(temp).alias(f"{prefix}_mean"),
            F.stddev_samp(temp).alias(f"{prefix}_std"),
            F.count(temp).alias(f"{prefix}_count")]


def with_bin(df: DataFrame, axis: BinAxis, value_col: str = "alt_temp",
             name: str = "bin", keep_unbinned: bool = False) -> DataFrame:
    """Add the bin index of ``value_col``; drop samples without a bin."""
    out = axis.assign(df, value_col, name)
    return out if keep_unbinned else out.where(F.col(name).isNotNull())


def with_mid(df: DataFrame, axis: BinAxis, bin_col: str = "bin",
             name: str = "bin_mid") -> DataFrame:
    return df.withColumn(name, axis.mid(F.col(bin_col)))


def bin_profile_stats(samples: DataFrame, axis: BinAxis, value_col: str = "alt_temp",
                      group: list[str] | None = None) -> DataFrame:
    """Per bin (and optional extra group columns): bin_mid, alt_mean over all
    binned samples, temp_mean, temp_std and temp_count."""
    group = group or []
    binned = with_bin(samples, axis, value_col)
    stats = binned.groupBy(*group, "bin").agg(
        F.avg(value_col).alias("alt_mean"), *temp_stats())
    return with_mid(stats, axis).select(*group, "bin", "bin_mid", "alt_mean",
                                        "temp_mean", "temp_std", "temp_count")


def dense_bins(stats: DataFrame, axis: BinAxis, spark) -> DataFrame:
    """Report every declared bin: empty ones get count 0 and NULL statistics.

    The declared bins come from ``spark.range`` over the axis; the statistics
    table has at most one row per declared bin, so the join is bounded by the
    axis size.
    """
    n = axis.static_n_bins()
    declared = spark.range(n).select(F.col("id").cast("int").alias("bin"))
    declared = with_mid(declared, axis)
    joined = declared.join(F.broadcast(stats.drop("bin_mid")), "bin", "left")
    return joined.withColumn("temp_count", F.coalesce(F.col("temp_count"), F.lit(0)).cast("long"))


def variability(stats: DataFrame) -> DataFrame:
    """Relative deviation std/mean, standard error std/sqrt(n) and error/mean.

    Each is NULL where an input is NULL or a divisor is zero, and all use the
    same bin's own deviation and count.
    """
    return stats.withColumns({
        "rel_std": F.try_divide(F.col("temp_std"), F.col("temp_mean")),
        "std_err": F.try_divide(F.col("temp_std"), F.sqrt(F.col("temp_count").cast("double"))),
    }).withColumn("rel_err", F.try_divide(F.col("std_err"), F.col("temp_mean")))


def direction_difference(samples: DataFrame, axis: BinAxis,
                         value_col: str = "alt_temp") -> DataFrame:
    """Inbound minus outbound mean temperature per bin in one aggregation."""
    binned = with_bin(samples, axis, value_col)
    t_in = F.when(F.col("inout") == F.lit("i"), F.col("temp"))
    t_out = F.when(F.col("inout") == F.lit("o"), F.col("temp"))
    stats = binned.groupBy("bin").agg(
        F.avg(t_in).alias("in_mean"), F.count(t_in).alias("in_count"),
        F.avg(t_out).alias("out_mean"), F.count(t_out).alias("out_count"))
    stats = stats.where((F.col("in_count") > 0) | (F.col("out_count") > 0))
    return with_mid(stats, axis).select(
        "bin", "bin_mid", "in_mean", "in_count", "out_mean", "out_count",
        (F.col("in_mean") - F.col("out_mean")).alias("diff"))


def bin_means_join(samples: DataFrame, axis: BinAxis, value_col: str = "alt_temp",
                   with_std: bool = False) -> DataFrame:
    """Attach the mean (and deviation) of non-NULL temperatures of each
    sample's bin. The per-bin table is bounded by the axis, so it is
    broadcast back to the samples instead of a window over each bin."""
    binned = with_bin(samples, axis, value_col)
    aggs = [F.avg("temp").alias("bin_mean")]
    if with_std:
        aggs.append(F.stddev_samp("temp").alias("bin_std"))
    per_bin = with_mid(binned.groupBy("bin").agg(*aggs), axis)
    return binned.join(F.broadcast(per_bin), "bin")
