"""Column building blocks: bin rules, physics and file names."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerostrata.functions.binning import BinAxis, assign_bins
from aerostrata.functions.physics import gravity, specific_heat, uneven_gradient


def _bins(spark, axis, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    return [r.b for r in axis.assign(df, "x", "b").orderBy("i").collect()]


def test_right_closed_bins_with_excluded_stop(spark):
    axis = BinAxis.arange(100, 200, 3)
    xs = [100.0, 100.5, 103.0, 103.5, 199.0, 199.5, float("nan"), None]
    assert _bins(spark, axis, xs) == [None, 0, 0, 1, 32, None, None, None]


def test_inexact_edge_is_decided_by_the_edge(spark):
    assert _bins(spark, BinAxis.linear(0, 24, 10), [16.8, 0.0, 24.0, 2.4]) == [6, None, 9, 0]


def test_log_bins(spark):
    axis = BinAxis.geometric(1e-6, 1e-2, 4)
    assert _bins(spark, axis, [1e-6, 5e-6, 1e-2]) == [None, 0, 3]
    mid = spark.range(1).select(axis.mid(F.lit(0)).alias("m")).first().m
    assert math.isclose(mid, 5.5e-6, rel_tol=1e-12)


def test_zero_width_range_has_no_bins(spark):
    assert _bins(spark, BinAxis.arange(F.lit(5.0), F.lit(5.0), 1.0), [5.0, 4.0]) == [None, None]


def test_matches_pandas_cut_on_random_values(spark):
    rng = np.random.default_rng(3)
    xs = np.concatenate([rng.uniform(90, 235, 2000), np.arange(95, 230, 2.0)])
    edges = np.arange(95, 230, 2)
    expected = pd.cut(xs, edges, labels=False)
    got = _bins(spark, BinAxis.arange(95, 230, 2), [float(x) for x in xs])
    exp = [None if np.isnan(e) else int(e) for e in expected]
    assert got == exp


def test_bin_bounds_and_midpoint(spark):
    df = spark.createDataFrame([(101.0,), (100.0,)], "alt_temp double")
    rows = assign_bins(df, BinAxis.arange(100, 200, 3), "alt_temp").collect()
    assert (rows[0].bin, rows[0].bin_lo, rows[0].bin_hi, rows[0].bin_mid) == (0, 100.0, 103.0, 101.5)
    assert rows[1].bin is None and rows[1].bin_mid is None


def _gradient(spark, zs, ts):
    df = spark.createDataFrame([(i, z, t) for i, (z, t) in enumerate(zip(zs, ts))],
                               "i int, z double, t double")
    w = Window.orderBy("i")
    return [r.g for r in df.withColumn("g", uneven_gradient("t", "z", w)).orderBy("i").collect()]


def test_uneven_gradient_matches_numpy(spark):
    z, t = [0.0, 1.0, 3.0, 6.0], [100.0, 110.0, 105.0, 130.0]
    got = _gradient(spark, z, t)
    assert np.allclose(got, np.gradient(t, z))
    assert np.allclose(got, [10, 5.833333333, 1.833333333, 8.333333333])


def test_gradient_of_linear_profile_is_exact(spark):
    z = [0.0, 0.5, 2.0, 2.25, 7.0]
    assert np.allclose(_gradient(spark, z, [3 * v + 1 for v in z]), [3.0] * 5)


def test_degenerate_gradients_are_null(spark):
    assert _gradient(spark, [1.0], [5.0]) == [None]
    got = _gradient(spark, [0.0, 1.0, 1.0, 2.0], [1.0, 2.0, 3.0, 4.0])
    assert got[1] is None and got[2] is None
    got = _gradient(spark, [0.0, 1.0, 2.0], [1.0, None, 3.0])
    assert got == [None, None, None]


def test_specific_heat_and_gravity(spark):
    row = spark.range(1).select(
        *[specific_heat(F.lit(t)).alias(f"c{t}") for t in (100.0, 200.0, 300.0)],
        *[gravity(F.lit(z)).alias(f"g{int(z)}") for z in (0.0, 100e3, 200e3)]).first()
    assert [round(v, 2) for v in row[:3]] == [662.14, 733.98, 871.82]
    assert [round(v, 6) for v in row[3:]] == [3.71316, 3.503787, 3.311636]


def test_calendar_fields_are_utc_in_any_session_zone(spark):
    from aerostrata.functions.timeutil import parse_utc, utc_month, utc_month_range, utc_year
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1422748800.5,)], "u double").select(
            F.timestamp_seconds("u").alias("t"))
        start, end = utc_month_range(2015, 2)
        r = df.select(utc_year("t").alias("y"), utc_month("t").alias("m"),
                      ((F.col("t") >= start) & (F.col("t") < end)).alias("inside"),
                      (parse_utc(F.lit("2015-02-01 00:00:00.5")) == F.col("t")).alias("same")).first()
        assert (r.y, r.m, r.inside, r.same) == (2015, 2, True, True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
