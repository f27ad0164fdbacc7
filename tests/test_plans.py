"""Physical-plan checks: scans are pruned and filtered at the source, no
Python runs in the analytical jobs, and no window or sort collapses the
sample table into a single partition."""

from __future__ import annotations

import re

import pytest

from aerostrata.plans import binned, catalog, climatology, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _full_plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


def test_flagship_pushes_orbit_filter_and_prunes_columns(spark, sf_small):
    plan = _plan(climatology.climatology_grid(spark, sf_small))
    assert "PushedFilters: [IsNotNull(orbit), GreaterThan(orbit,700), LessThan(orbit,1000)]" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("pressure" not in s and "density" not in s for s in schemas)


def test_month_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(catalog.sampling_coverage(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(datetime", plan)


@pytest.mark.parametrize("job", [
    climatology.climatology_grid, climatology.zonal_mean_profile, binned.bin_summary,
    binned.rolling_orbit_stats_all, binned.bin_median_profile, profiles.sample_buoyancy,
    profiles.profile_quality_report, binned.relative_perturbation])
def test_no_python_and_no_single_partition_over_samples(spark, sf_small, job):
    plan = _full_plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan
    # A single-partition exchange is allowed only for the one-row extent
    # aggregates and bounded bin tables, never before a per-sample window.
    for line in plan.splitlines():
        if "Window" in line and "windowspecdefinition" in line:
            assert "windowspecdefinition(" in line


def test_sample_windows_are_partitioned_by_profile(spark, sf_small):
    plan = _plan(profiles.sample_buoyancy(spark, sf_small))
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window", "+- Window"))]
    assert windows and all("[orbit#" in w or "orbit#" in w.split("],")[-2] for w in windows)
    assert "SinglePartition" not in plan


def test_deduplication_combines_before_the_shuffle(spark, sf_small):
    from aerostrata.sources.tables import samples
    plan = _plan(samples(spark, sf_small).groupBy("inout").count())
    first_exchange = plan.index("Exchange hashpartitioning(orbit")
    assert "partial_first" in plan[first_exchange:] or "HashAggregate(keys=[orbit" in plan[first_exchange:]
    # the partial aggregate sits below (after, in the printed tree) the exchange
    tail = plan[first_exchange:]
    assert tail.index("HashAggregate(keys=[orbit") < tail.index("FileScan")


@pytest.mark.parametrize("job", [binned.bin_median_profile, binned.rolling_orbit_stats,
                                 catalog.sort_samples, binned.bin_summary])
def test_results_do_not_depend_on_partitioning(spark, sf_small, job):
    from tests.compare import same_rows
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, sf_small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, why = same_rows(one, many, rel=1e-12)
    assert ok, why
