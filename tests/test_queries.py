"""Queries whose results SQL cannot state exactly: approximate sketches,
array reshapes, clustering and iterative clipping, checked by their
defining properties or by brute force over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from aerostrata.plans import binned, catalog, climatology, profiles
from tests.compare import duck

DEDUP = """SELECT * FROM profile_samples
           QUALIFY row_number() OVER (PARTITION BY orbit, inout, level) = 1"""


def _binned_temps(data_dir):
    df = duck(data_dir).execute(f"SELECT alt_temp, temp FROM ({DEDUP})").df()
    df["temp"] = df["temp"].where(~np.isnan(df["temp"]))
    df["bin"] = pd.cut(df["alt_temp"], np.arange(95, 230, 2), labels=False)
    return df.dropna(subset=["bin", "temp"])


def test_approx_quantiles_are_values_within_rank_tolerance(spark, sf_mid):
    exact = _binned_temps(sf_mid)
    for r in binned.approx_bin_quantiles(spark, sf_mid).collect():
        vals = np.sort(exact.loc[exact["bin"] == r.bin, "temp"].to_numpy())
        n = len(vals)
        assert r.temp_count == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(ranks - math.ceil(q * n))) <= 0.01 * n + 1e-9


def test_approx_profiles_per_month_within_five_percent(spark, sf_mid):
    exact = duck(sf_mid).execute("""
        SELECT year(datetime) y, month(datetime) m, count(DISTINCT (orbit, inout)) n
        FROM profile_samples WHERE datetime IS NOT NULL GROUP BY ALL""").fetchall()
    got = {(r.year, r.month): r.profiles_approx
           for r in catalog.approx_profiles_per_month(spark, sf_mid).collect()}
    assert len(got) == len(exact)
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n


def test_profile_series_is_aligned_and_altitude_ordered(spark, sf_odd):
    ref = duck(sf_odd).execute(f"""
        SELECT orbit, inout, list(temp ORDER BY alt_temp, level) t,
               list(alt_temp ORDER BY alt_temp, level) a
        FROM ({DEDUP}) WHERE alt_temp IS NOT NULL AND NOT isnan(alt_temp) GROUP BY ALL""").fetchall()
    got = {(r.orbit, r.inout): r for r in profiles.profile_series(spark, sf_odd).collect()}
    assert len(got) == len(ref)
    for orbit, inout, t, a in ref:
        r = got[(orbit, inout)]
        assert list(r.alt_temp) == list(a)
        assert [None if v is None or math.isnan(v) else v for v in t] == list(r.temp)
        assert len(r.temp) == len(r.pressure) == len(r.lat) == len(r.lon)


def test_grid_matrix_holds_the_grid_cells(spark, sf_mid):
    grid = {(r.x_bin, r.y_bin): r for r in climatology.climatology_grid(spark, sf_mid).collect()}
    ys = sorted({y for _, y in grid})
    rows = climatology.grid_matrix(spark, sf_mid).collect()
    assert {r.x_bin for r in rows} == {x for x, _ in grid}
    for r in rows:
        assert len(r.y_mids) == len(ys) == len(r.temp_mean) == len(r.n2)
        for k, y in enumerate(ys):
            cell = grid.get((r.x_bin, y))
            assert r.temp_mean[k] == (cell.temp_mean if cell else None)
            assert r.n2[k] == (cell.n2 if cell else None)


def test_sigma_clipped_bin_mean_matches_brute_force(spark, sf_mid):
    exact = _binned_temps(sf_mid)
    got = {r.bin: r for r in binned.sigma_clipped_bin_mean(spark, sf_mid).collect()}
    assert set(got) == set(exact["bin"].astype(int))
    for b, grp in exact.groupby("bin"):
        vals, rounds = list(grp["temp"]), 0
        while len(vals) >= 2:
            m, s = np.mean(vals), np.std(vals, ddof=1)
            keep = [v for v in vals if not abs(v - m) > 3 * s]
            if len(keep) == len(vals):
                break
            vals, rounds = keep, rounds + 1
        r = got[int(b)]
        assert (r.kept, r.rounds) == (len(vals), rounds)
        assert math.isclose(r.clipped_mean, np.mean(vals), rel_tol=1e-9)


def test_profile_clusters_assign_each_profile_to_its_nearest_centre(spark, sf_mid):
    from aerostrata.operators.clusters import profile_vectors
    from aerostrata.plans.axes import ALT_5KM
    from aerostrata.sources.tables import samples

    out = binned.profile_clusters(spark, sf_mid, k=3).collect()
    shapes = {(r.orbit, r.inout): r.shape
              for r in profile_vectors(samples(spark, sf_mid), ALT_5KM).collect()}
    assert len(out) == len(shapes)
    centres = {r.cluster: np.array(r.centre) for r in out}
    assert set(centres) <= {0, 1, 2}
    for r in out:
        v = np.array(shapes[(r.orbit, r.inout)])
        dists = {c: float(np.linalg.norm(v - m)) for c, m in centres.items()}
        assert math.isclose(r.distance, dists[r.cluster], rel_tol=1e-9, abs_tol=1e-9)
        assert dists[r.cluster] <= min(dists.values()) + 1e-6
