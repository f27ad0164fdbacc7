"""Per-sample and per-profile jobs: lapse rate, stability, buoyancy and
profile summaries.

The derivative along each profile is a window partitioned by (orbit, inout)
and ordered by level, over deduplicated samples; a profile holds a few hundred
levels, so every window partition stays small however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.operators.profiles import (altitude_series, mean_location,
                                           quality_report, stability_summary,
                                           temperature_extremes, with_buoyancy,
                                           with_gradient)
from aerostrata.sources.tables import raw_samples, samples


def sample_buoyancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """N^2 of every sample with altitude-dependent and with constant gravity."""
    b = with_buoyancy(samples(spark, data_dir))
    return b.select("orbit", "inout", "level", "alt_temp", "temp", "n2", "n2_const")


def vertical_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """dT/dz (K per metre) at every sample on its uneven altitude grid."""
    g = with_gradient(samples(spark, data_dir))
    return g.select("orbit", "inout", "level", "alt_temp", "dtdz")


def static_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static stability dT/dz + g/cp per sample, both gravity models."""
    b = with_buoyancy(samples(spark, data_dir))
    return b.select("orbit", "inout", "level", "stability", "stability_const")


def profile_stability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: unstable samples and where N^2 is lowest."""
    return stability_summary(with_buoyancy(samples(spark, data_dir), constant_g=False))


def profile_temperature_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: coldest and warmest temperature and their altitudes."""
    return temperature_extremes(samples(spark, data_dir))


def profile_mean_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude and local solar time of each profile."""
    return mean_location(samples(spark, data_dir)).select(
        "orbit", "inout", "samples", "lat_mean", "lst_mean")


def profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Altitude-ordered arrays of temperature, pressure and ground track."""
    return altitude_series(samples(spark, data_dir), ["alt_temp", "temp", "pressure", "lat", "lon"])


def profile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: repeats, missing values, altitude order and density fit."""
    return quality_report(raw_samples(spark, data_dir)).select(
        "orbit", "inout", "rows", "samples", "temp_levels", "den_levels", "temp_missing",
        "alt_min", "alt_max", "alt_rising", "first_time", "last_time")

