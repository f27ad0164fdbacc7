"""Selections, joins, alignment and explicit-edge binning."""

from __future__ import annotations

import numpy as np
import pandas as pd

from aerostrata.functions.binning import edges_index
from aerostrata.operators import selection as sel


def _samples(spark):
    rows = [(o, io, lv, 100.0 + lv, 150.0 + o) for o in (700, 701, 705, 730, 999, 1000)
            for io in ("i", "o") for lv in range(3)]
    return spark.createDataFrame(rows, "orbit int, inout string, level int, alt_temp double, temp double")


def test_filters(spark):
    s = _samples(spark)
    assert {r.orbit for r in sel.filter_orbit_range(s, 700, 1000).collect()} == {701, 705, 730, 999}
    assert {r.orbit for r in sel.filter_orbit_range(s, 700, 720, "left").collect()} == {700, 701, 705}
    assert {r.orbit for r in sel.filter_orbit_centered(s, 705, 10).collect()} == {701, 705}
    assert {r.orbit for r in sel.filter_first_orbits(s, 6).collect()} == {700, 701, 705}
    assert sel.filter_direction(s, "i").where("inout <> 'i'").count() == 0


def test_top_k_and_alignment(spark):
    s = _samples(spark)
    assert [tuple(r) for r in sel.first_n(s, ["orbit", "inout"], 3).collect()] == [
        (700, "i"), (700, "o"), (701, "i")]
    assert sel.first_n_profiles(s, 3).count() == 9
    assert [r.level for r in sel.preview_rows(s, 2).collect()] == [0, 1]
    t = spark.createDataFrame([(1, "i", 0, 5.0), (1, "i", 1, 6.0)], "orbit int, inout string, level int, temp double")
    d = spark.createDataFrame([(1, "i", 0, 9.0), (1, "i", 2, 7.0)], "orbit int, inout string, level int, density double")
    got = sorted((r.level, r.temp, r.density) for r in sel.align_by_level(t, d).collect())
    assert got == [(0, 5.0, 9.0), (1, 6.0, None), (2, None, 7.0)]


def test_join_bin_stats_suffixes_and_full_alignment(spark):
    a = spark.createDataFrame([(0, 1.0), (1, 2.0)], "bin int, temp_mean double")
    b = spark.createDataFrame([(1, 3.0), (2, 4.0)], "bin int, temp_mean double")
    inner = sel.join_bin_stats(a, b, ["bin"]).collect()
    assert [(r.bin, r.temp_mean_a, r.temp_mean_b) for r in inner] == [(1, 2.0, 3.0)]
    assert sel.join_bin_stats(a, b, ["bin"], how="full").count() == 3


def test_union_and_pivot(spark):
    a = spark.createDataFrame([(1, 2.0)], "orbit int, temp double")
    b = spark.createDataFrame([(2,)], "orbit int")
    assert sorted((r.orbit, r.temp) for r in sel.union_profiles(a, b).collect()) == [(1, 2.0), (2, None)]
    g = spark.createDataFrame([(0, 0, 1.0), (0, 2, 3.0), (1, 2, 5.0)], "x_bin int, y_bin int, v double")
    p = {r.x_bin: r for r in sel.pivot_grid(g, "v").collect()}
    assert (p[0]["0"], p[0]["2"], p[1]["0"], p[1]["2"]) == (1.0, 3.0, None, 5.0)


def test_epoch_to_timestamp(spark):
    r = spark.createDataFrame([(1422748800.5,), (float("nan"),)], "u double").select(
        sel.epoch_to_timestamp("u").alias("t")).collect()
    assert str(r[0].t) == "2015-02-01 00:00:00.500000" and r[1].t is None


def test_explicit_edges_match_pandas_cut(spark):
    edges = [80.0, 85.5, 90.0, 120.25, 121.0, 300.0]
    xs = list(np.random.default_rng(4).uniform(70, 310, 500)) + edges
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "i int, x double")
    got = [r.b for r in df.select("i", edges_index("x", edges).alias("b")).orderBy("i").collect()]
    exp = [None if np.isnan(v) else int(v) for v in pd.cut(xs, edges, labels=False)]
    assert got == exp


def test_bin_filters_projection_and_units(spark):
    stats = spark.createDataFrame([(0, 100.0, 3), (1, 180.0, 20), (2, 120.0, 11)],
                                  "bin int, bin_mid double, temp_count long")
    assert [r.bin for r in sel.filter_bin_stats(stats, 11, 180.0).collect()] == [2]
    assert sel.filter_bin_stats(stats, 6).count() == 2
    p = sel.project_columns(stats, ["bin", "bin_mid"], {"bin_mid": "mid"})
    assert p.columns == ["bin", "mid"]
    assert sorted(r.bin for r in sel.every_nth_key(stats, "bin", 2).collect()) == [0, 2]
    assert sel.distinct_keys(stats, ["bin"]).count() == 3
    r = stats.select(sel.km_to_m("bin_mid").alias("m"), sel.n2_reporting_units("bin_mid").alias("u")).first()
    assert (r.m, r.u) == (100000.0, 1000000.0)


def test_month_filter_and_incomplete_rows(spark):
    import datetime as dt
    df = spark.createDataFrame(
        [(1, dt.datetime(2015, 1, 31, 23, 59, 59), 1.0), (2, dt.datetime(2015, 2, 1), None),
         (3, dt.datetime(2015, 2, 28, 23, 59, 59), 3.0), (4, dt.datetime(2015, 3, 1), 4.0)],
        "k int, datetime timestamp, temp double")
    assert [r.k for r in sel.filter_calendar_month(df, 2015, 2).orderBy("k").collect()] == [2, 3]
    assert [r.k for r in sel.drop_incomplete(df, ["temp"]).orderBy("k").collect()] == [1, 3, 4]
