"""Operators checked against brute-force computations on small inputs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from aerostrata.functions.binning import BinAxis
from aerostrata.operators.binned import dense_bins, bin_profile_stats
from aerostrata.operators.robust import sigma_clip
from aerostrata.operators.rolling import rolling_window_stats


def _clip_brute(values, k=3.0):
    vals, rounds = list(values), 0
    while len(vals) >= 2:
        m, s = np.mean(vals), np.std(vals, ddof=1)
        keep = [v for v in vals if not abs(v - m) > k * s]
        if len(keep) == len(vals):
            break
        vals, rounds = keep, rounds + 1
    return vals, rounds


def test_sigma_clip_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    groups = {0: list(rng.normal(200, 5, 200)) + [400.0, 390.0, 20.0],
              1: [1.0], 2: [5.0, 5.0, 5.0], 3: list(rng.normal(0, 1, 50)) + [30.0]}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [(1, None)]
    out = {r.bin: r for r in sigma_clip(spark.createDataFrame(rows, "bin int, temp double"),
                                        ["bin"]).collect()}
    for g, vs in groups.items():
        kept, rounds = _clip_brute(vs)
        r = out[g]
        assert r.kept == len(kept) and r.removed == len(vs) - len(kept) and r.rounds == rounds
        assert math.isclose(r.clipped_mean, np.mean(kept), rel_tol=1e-12)


def test_rolling_windows_match_direct_windows(spark):
    rng = random.Random(2)
    rows = [(o, b, float(rng.gauss(200, 10))) for o in (1, 2, 5, 30, 31, 60)
            for b in (0, 1) for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "orbit int, bin int, temp double")
    anchors = spark.createDataFrame([(1,), (2,), (30,)], "anchor_orbit int")
    got = {(r.anchor_orbit, r.bin): r for r in rolling_window_stats(df, anchors, 20).collect()}
    for a in (1, 2, 30):
        for b in (0, 1):
            vals = [t for o, bb, t in rows if bb == b and a <= o < a + 20]
            r = got[(a, b)]
            assert r.temp_count == len(vals)
            assert math.isclose(r.temp_mean, np.mean(vals), rel_tol=1e-12)
            if len(vals) > 1:
                assert math.isclose(r.temp_std, np.std(vals, ddof=1), rel_tol=1e-9)
    assert {k[0] for k in got} == {1, 2, 30}


def test_binned_plus_unbinned_is_everything_and_dense_bins(spark):
    rows = [(float(a), 150.0) for a in (95, 96, 97.5, 229, 230, 100)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "alt_temp double, temp double")
    axis = BinAxis.arange(95, 230, 2)
    stats = bin_profile_stats(df, axis)
    assert stats.agg(F.sum("temp_count")).first()[0] == 4
    dense = dense_bins(stats, axis, spark)
    assert dense.count() == 67
    assert dense.where("temp_count = 0").count() == 67 - stats.count()
