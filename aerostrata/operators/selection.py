"""Selections, orderings, joins and set operations on sample and bin tables.

Small composable DataFrame -> DataFrame steps used by the jobs and available
to users building their own: filters that reach the Parquet scan, top-k
selections that never sort the whole table, joins of per-bin tables and
position-wise alignment of the two sides of a profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.timeutil import utc_month_range
from aerostrata.schema import PROFILE_KEY, SAMPLE_KEY


def filter_direction(df: DataFrame, inout: str) -> DataFrame:
    """Samples of one direction, 'i' (inbound) or 'o' (outbound)."""
    if inout not in ("i", "o"):
        raise ValueError("direction must be 'i' or 'o'")
    return df.where(F.col("inout") == F.lit(inout))


def filter_orbit_range(df: DataFrame, lo: int, hi: int, closed: str = "open") -> DataFrame:
    """Orbits in (lo, hi) for ``closed="open"`` or [lo, hi) for ``"left"``."""
    lower = F.col("orbit") > lo if closed == "open" else F.col("orbit") >= lo
    return df.where(lower & (F.col("orbit") < hi))


def filter_orbit_centered(df: DataFrame, center: int, n_orbits: int) -> DataFrame:
    """Orbits strictly within ``center -/+ n_orbits // 2``."""
    half = n_orbits // 2
    return filter_orbit_range(df, center - half, center + half)


def filter_first_orbits(df: DataFrame, width: int) -> DataFrame:
    """Rows with m <= orbit < m + width, m the least orbit of ``df``; m is a
    scalar subquery, not a driver round trip."""
    m = df.agg(F.min("orbit")).scalar()
    return df.where((F.col("orbit") >= m) & (F.col("orbit") < m + F.lit(width)))


def filter_calendar_month(df: DataFrame, year: int, month: int,
                          time_col: str = "datetime") -> DataFrame:
    """Rows whose UTC timestamp falls in one calendar month, as a half-open
    timestamp range so that the predicate reaches the scan."""
    start, end = utc_month_range(year, month)
    return df.where((F.col(time_col) >= start) & (F.col(time_col) < end))


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows missing any of ``columns`` (all columns when None)."""
    return df.na.drop(subset=columns)


def filter_bin_stats(stats: DataFrame, min_count: int = 1, max_mid: float | None = None,
                     count_col: str = "temp_count", mid_col: str = "bin_mid") -> DataFrame:
    """Keep bins with at least ``min_count`` values (and a midpoint below
    ``max_mid``): counts of more than 0, 5 or 10 are min_count 1, 6 or 11."""
    out = stats.where(F.col(count_col) >= F.lit(min_count))
    return out if max_mid is None else out.where(F.col(mid_col) < F.lit(max_mid))


def project_columns(df: DataFrame, keep: list[str] | None = None,
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Select and rename columns."""
    out = df.select(*keep) if keep else df
    return out.withColumnsRenamed(rename) if rename else out


def sort_samples(df: DataFrame, by: str = "orbit") -> DataFrame:
    """Global sort by ``by`` (missing last), ties broken by the sample key.
    A range shuffle, so each task sorts one key range."""
    ties = [F.col(c) for c in SAMPLE_KEY if c != by]
    return df.orderBy(F.col(by).asc_nulls_last(), *ties)


def first_n(df: DataFrame, key: list[str], n: int) -> DataFrame:
    """The n smallest distinct keys (a top-k, not a full sort)."""
    return df.select(*key).distinct().orderBy(*key).limit(n)


def first_n_profiles(df: DataFrame, n: int) -> DataFrame:
    """Samples of the first n profiles in key order: the keys are a top-k and
    a bounded broadcast for the semi-join."""
    keys = first_n(df, PROFILE_KEY, n)
    return df.join(F.broadcast(keys), PROFILE_KEY, "left_semi")


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in sample-key order."""
    return df.orderBy(*SAMPLE_KEY).limit(n)


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def union_profiles(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def join_bin_stats(a: DataFrame, b: DataFrame, keys: list[str],
                   suffixes: tuple[str, str] = ("_a", "_b"), how: str = "inner") -> DataFrame:
    """Join two per-bin tables on their bin keys, suffixing clashing names.
    ``how="full"`` aligns them keeping bins present on either side."""
    clash = (set(a.columns) & set(b.columns)) - set(keys)
    a2 = a.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    b2 = b.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return a2.join(b2, keys, how)


def align_by_level(temps: DataFrame, dens: DataFrame) -> DataFrame:
    """Pair the temperature and density sides of profiles by level position,
    keeping levels present on either side (the shorter side is NULL)."""
    return temps.join(dens, SAMPLE_KEY, "full")


def pivot_grid(grid: DataFrame, value: str, x: str = "x_bin", y: str = "y_bin") -> DataFrame:
    """One row per x bin, one column per observed y bin (named by index)
    holding ``value``; holes are NULL. The y bins are listed first (bounded
    by the axis) so the pivot does not infer them."""
    ys = [r[0] for r in grid.select(y).distinct().orderBy(y).collect()]
    return grid.groupBy(x).pivot(y, ys).agg(F.first(value))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Fractional Unix seconds to a UTC timestamp (microsecond precision,
    truncated); NULL and NaN give NULL."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(F.nanvl(s, F.lit(None).cast("double")))


def km_to_m(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c * F.lit(1000.0)


def n2_reporting_units(c: Column | str) -> Column:
    """N^2 in units of 1e-4 s^-2, as figures report it."""
    c = F.col(c) if isinstance(c, str) else c
    return c * F.lit(1e4)


def every_nth_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows whose ``key`` is at position 0, n, 2n, ... among the distinct
    keys in ascending order (distinct keys are few: bins of an axis)."""
    keys = df.select(key).distinct()
    pos = keys.withColumn("_p", F.row_number().over(Window.orderBy(key)) - 1)
    keep = pos.where(F.col("_p") % n == 0).select(key)
    return df.join(F.broadcast(keep), key, "left_semi")
