"""Property tests: bin assignment agrees with pandas.cut on arbitrary axes,
and the gradient is exact for linear profiles on arbitrary uneven grids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window

from aerostrata.functions.binning import BinAxis
from aerostrata.functions.physics import with_gradient_column

SETTINGS = settings(max_examples=15, deadline=None)


@SETTINGS
@given(lo=st.integers(-200, 200), step=st.sampled_from([0.5, 1.0, 2.0, 2.5, 3.0, 5.0]),
       n=st.integers(1, 40),
       xs=st.lists(st.floats(-300, 500, allow_nan=False), min_size=1, max_size=60))
def test_arange_axis_matches_pandas_cut(spark, lo, step, n, xs):
    hi = lo + step * n + step / 2
    edges = np.arange(lo, hi, step)
    probes = xs + list(edges)
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(probes)], "i int, x double")
    got = [r.b for r in BinAxis.arange(lo, hi, step).assign(df, "x", "b").orderBy("i").collect()]
    exp = pd.cut(probes, edges, labels=False) if len(edges) > 1 else [np.nan] * len(probes)
    assert got == [None if np.isnan(v) else int(v) for v in exp]


@SETTINGS
@given(lo=st.floats(-100, 100), width=st.floats(0.5, 400), n=st.integers(1, 24),
       xs=st.lists(st.floats(-600, 600, allow_nan=False), min_size=1, max_size=60))
def test_linear_axis_matches_pandas_cut(spark, lo, width, n, xs):
    hi = lo + width
    edges = np.linspace(lo, hi, n + 1)
    probes = xs + list(edges)
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(probes)], "i int, x double")
    got = [r.b for r in BinAxis.linear(lo, hi, n).assign(df, "x", "b").orderBy("i").collect()]
    exp = pd.cut(probes, edges, labels=False)
    assert got == [None if np.isnan(v) else int(v) for v in exp]


@SETTINGS
@given(gaps=st.lists(st.floats(0.01, 50), min_size=1, max_size=30),
       slope=st.floats(-10, 10), offset=st.floats(-500, 500))
def test_gradient_of_linear_profiles_is_the_slope(spark, gaps, slope, offset):
    z = np.concatenate([[0.0], np.cumsum(gaps)])
    rows = [(i, float(zz), float(slope * zz + offset)) for i, zz in enumerate(z)]
    df = spark.createDataFrame(rows, "i int, z double, t double")
    out = with_gradient_column(df, "t", "z", Window.orderBy("i"), "g").orderBy("i").collect()
    assert np.allclose([r.g for r in out], slope, rtol=1e-6, atol=1e-6)


@SETTINGS
@given(groups=st.dictionaries(
    st.integers(0, 3),
    st.lists(st.one_of(st.floats(150, 250), st.sampled_from([0.0, 1000.0])),
             min_size=1, max_size=60), min_size=1, max_size=3))
def test_sigma_clip_matches_a_direct_loop(spark, groups):
    from aerostrata.operators.robust import sigma_clip
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    out = {r.bin: r for r in sigma_clip(spark.createDataFrame(rows, "bin int, temp double"),
                                        ["bin"]).collect()}
    for g, vs in groups.items():
        vals, rounds = list(vs), 0
        while len(vals) >= 2:
            m, s = np.mean(vals), np.std(vals, ddof=1)
            keep = [v for v in vals if not abs(v - m) > 3 * s]
            if len(keep) == len(vals):
                break
            vals, rounds = keep, rounds + 1
        r = out[g]
        assert (r.kept, r.rounds) == (len(vals), rounds)
        assert np.isclose(r.clipped_mean, np.mean(vals), rtol=1e-9)
