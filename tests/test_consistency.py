"""Checks of the sample table. All profiles are made up for the tests."""

from __future__ import annotations

import math

import pytest

from aerostrata.plans import consistency
from aerostrata.schema import SAMPLE_VALUES

SCHEMA = "orbit int, inout string, level int, " + ", ".join(f"{c} double" for c in SAMPLE_VALUES)


def table(spark, rows):
    """Samples from (orbit, level, values by name)."""
    return spark.createDataFrame(
        [(orbit, "i", level, *(values.get(c) for c in SAMPLE_VALUES)) for orbit, level, values in rows], SCHEMA)


def test_audit_tells_what_differs(spark):
    own = [(1, 0, {"temp": 100.0}), (1, 1, {"lat": 1.0}), (2, 0, {"temp": 150.0}), (2, 1, {}), (3, 0, {})]
    other = [(1, 0, {"temp": 100.0}), (1, 1, {"lat": 1.0}), (2, 0, {"temp": 148.5}), (2, 2, {}), (4, 0, {})]
    rows = consistency.audit(table(spark, own), table(spark, other)).orderBy("orbit").collect()
    assert [tuple(row)[2:] for row in rows] == [
        ("equal", 2, 2, 0, 0.0), ("differs", 2, 2, 3, 1.5), ("extra", 1, 0, 1, None), ("missing", 0, 1, 1, None)]


def test_audit_covers_every_profile(spark, sf_small):
    rows = consistency.sample_table_audit(spark, sf_small).collect()
    keys = {(r.orbit, r.inout) for r in rows}
    assert len(keys) == len(rows) and {r.status for r in rows} >= {"extra", "missing"}
    assert all((r.table_levels == 0) == (r.status == "missing") for r in rows)


def test_gas_in_balance_gets_its_temperature_back(spark):
    """The density of a gas of 200 K falls by its weight, also as gravity weakens."""
    planet, radius = 6.67408e-11 * 0.64171e24, 3396.2e3
    fall = consistency.CARBON_DIOXIDE * planet / (consistency.BOLTZMANN * 200)
    density = lambda km: 1e12 * math.exp(fall / (radius + km * 1000) - fall / (radius + 1e5))
    heights = [100 + k / 4 for k in range(200)]
    rows = [(1, k, {"alt_den": z, "density": density(z), "alt_temp": 110.0 + k, "temp": 150.0 + 2 * k})
            for k, z in enumerate(heights)]
    rows += [(2, 0, {"alt_den": 120.0, "density": 5.0}), (2, 1, {"alt_den": 120.0, "density": 7.0}),
             (2, 2, {"alt_den": 90.0, "density": 0.0}), (2, 3, {"alt_temp": 120.0, "temp": 99.0})]
    samples = table(spark, rows)
    found = consistency.hydrostatic_temperature(samples).orderBy("orbit", "alt_den").collect()
    assert len(found) == len(heights) + 1 and tuple(found[-1]) == (2, "i", 120.0, 200.0, 99.0)
    for row in found[:-1]:
        assert row.temp_den == pytest.approx(200, abs=0.01)
        assert row.temp_reported == (None if row.alt_den < 110 else pytest.approx(150 + 2 * (row.alt_den - 110)))
    thinner = consistency.hydrostatic_temperature(samples.withColumn("density", samples.density / 8))
    assert [r.temp_den for r in thinner.orderBy("orbit", "alt_den").collect()] == pytest.approx(
        [r.temp_den for r in found])
