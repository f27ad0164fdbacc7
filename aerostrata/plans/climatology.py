"""Gridded climatologies: temperature statistics and buoyancy per cell.

The flagship job bins samples of orbits 701-999 by longitude (ten bins) and
by altitude (5 km bins from the data's own range), then computes the mean,
deviation and count of temperature per cell and the buoyancy frequency
squared of each longitude bin's cell-mean profile.

Plan shape: one scan with the orbit filter pushed into Parquet, a map-side
deduplication of repeated exports, one aggregation to the (bounded) grid, and
a window over the grid only. The data-driven altitude range is a scalar
subquery over the same filtered scan, so nothing is collected while building
the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.binning import BinAxis
from aerostrata.operators.binned import temp_stats
from aerostrata.operators.grid import (binned_groups, every_nth_x_bin,
                                       grid_matrix as to_matrix, grid_stats,
                                       pooled_and_cells, with_series_buoyancy)
from aerostrata.plans.axes import (GRID_ALT_STEP, GRID_PRESSURE_BINS, LAT_10,
                                   LON_10, LS_10, LST_10)
from aerostrata.sources.tables import distinct_samples, raw_samples, read_table

GRID_COLUMNS = ["x_bin", "y_bin", "x_mid", "y_mid", "temp_mean", "temp_std",
                "temp_count", "y_mean", "n2"]


def orbit_range_raw(spark: SparkSession, data_dir: str, lo: int = 700,
                    hi: int = 1000) -> DataFrame:
    """Cleaned rows of orbits strictly between lo and hi, repeats kept."""
    return raw_samples(spark, data_dir).where((F.col("orbit") > lo) & (F.col("orbit") < hi))



def _extent(rows: DataFrame, col: str) -> Column:
    """(lo, hi) of a column as one scalar subquery. Repeated rows cannot
    change a least or greatest value, so this needs no deduplication."""
    return rows.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()


def data_range_axis(rows: DataFrame, col: str, step: float) -> BinAxis:
    """Fixed-step axis from the least value of ``col`` up to, not including,
    its greatest value, as a scalar subquery over ``rows``."""
    ext = _extent(rows, col)
    return BinAxis.arange(ext["lo"], ext["hi"], step)


def data_log_axis(rows: DataFrame, col: str, n_bins: int) -> BinAxis:
    """n_bins log-spaced bins between the least and greatest value of ``col``."""
    ext = _extent(rows, col)
    return BinAxis.geometric(ext["lo"], ext["hi"], n_bins)


def altitude_grid(samples: DataFrame, x_col: str, x_axis: BinAxis,
                  extent_rows: DataFrame | None = None,
                  step: float = GRID_ALT_STEP) -> DataFrame:
    """Grid of x_col by data-driven altitude bins with per-x-bin buoyancy.

    The altitude range is taken before samples lacking temp, x or altitude
    are dropped, from ``extent_rows`` when given (the same rows with repeats).
    """
    y_axis = data_range_axis(samples if extent_rows is None else extent_rows,
                             "alt_temp", step)
    kept = samples.na.drop(subset=["temp", x_col, "alt_temp"])
    cells = grid_stats(kept, x_col, x_axis, "alt_temp", y_axis)
    cells = with_series_buoyancy(cells, ["x_bin"], "y_bin", "temp_mean",
                                 F.col("y_mean") * F.lit(1000.0))
    return cells.select(*GRID_COLUMNS)


def _orbit_grid(spark: SparkSession, data_dir: str, x_col: str, x_axis: BinAxis) -> DataFrame:
    raw = orbit_range_raw(spark, data_dir)
    return altitude_grid(distinct_samples(raw), x_col, x_axis, extent_rows=raw)


def climatology_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude by altitude climatology of orbits 701-999 (the flagship)."""
    return _orbit_grid(spark, data_dir, "lon", LON_10)


def climatology_grid_lat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude by altitude climatology of orbits 701-999."""
    return _orbit_grid(spark, data_dir, "lat", LAT_10)


def climatology_grid_lst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-solar-time by altitude climatology of orbits 701-999."""
    return _orbit_grid(spark, data_dir, "lst", LST_10)


def climatology_grid_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude by log-pressure climatology of orbits 701-999.

    Cells are binned by pressure; the buoyancy of each longitude bin's
    cell-mean profile is taken against the cells' mean altitude.
    """
    raw = orbit_range_raw(spark, data_dir)
    samples = distinct_samples(raw)
    y_axis = data_log_axis(raw, "pressure", GRID_PRESSURE_BINS)
    kept = samples.na.drop(subset=["temp", "lon", "pressure"])
    cells = grid_stats(kept, "lon", LON_10, "pressure", y_axis, alt_col="alt_temp")
    cells = with_series_buoyancy(cells, ["x_bin"], "y_bin", "temp_mean",
                                 F.col("alt_mean") * F.lit(1000.0))
    return cells.select("x_bin", "y_bin", "x_mid", "y_mid", "temp_mean", "temp_std",
                        "temp_count", "y_mean", "alt_mean", "n2")


def climatology_atlas(spark: SparkSession, data_dir: str, x_axes: dict[str, BinAxis] | None = None,
                      alt_step: float = GRID_ALT_STEP, pressure_bins: int = GRID_PRESSURE_BINS,
                      orbits: tuple[int, int] | None = None) -> DataFrame:
    """Grids of every x axis by altitude and by pressure, over the whole mission.

    ``x_axes`` maps columns to their bins (default: longitude, local solar time
    and latitude, ten bins each); ``orbits`` limits the samples to a first and a
    last orbit. All grids come from one scan and one aggregation: each sample is
    counted once per pair of axes, before the shuffle.
    """
    x_axes = x_axes or {"lon": LON_10, "lst": LST_10, "lat": LAT_10}
    raw = raw_samples(spark, data_dir)
    if orbits:
        raw = raw.where(F.col("orbit").between(*orbits))
    y_axes = {"alt_temp": data_range_axis(raw, "alt_temp", alt_step),
              "pressure": data_log_axis(raw, "pressure", pressure_bins)}
    binned = distinct_samples(raw).where(F.col("temp").isNotNull())
    for name, axis in (x_axes | y_axes).items():
        binned = axis.assign(binned, name, f"{name}_bin")
    pairs = F.explode(F.array(*(F.struct(
        F.lit(x).alias("x_axis"), F.lit(y).alias("y_axis"), F.col(f"{x}_bin").alias("x_bin"),
        F.col(f"{y}_bin").alias("y_bin"), F.col(y).alias("y")) for x in x_axes for y in y_axes)))
    cells = binned_groups(
        binned.select("temp", "alt_temp", pairs.alias("pair")).select("temp", "alt_temp", "pair.*"),
        ["x_axis", "y_axis", "x_bin", "y_bin"],
        [*temp_stats(), F.avg("y").alias("y_mean"), F.avg("alt_temp").alias("alt_mean")])
    cells = with_series_buoyancy(cells, ["x_axis", "y_axis", "x_bin"], "y_bin", "temp_mean",
                                 F.col("alt_mean") * F.lit(1000.0))
    mids = {f"{k}_mid": F.coalesce(*(F.when(F.col(f"{k}_axis") == name, axis.mid(F.col(f"{k}_bin")))
                                     for name, axis in axes.items()))
            for k, axes in (("x", x_axes), ("y", y_axes))}
    return cells.withColumns(mids).select("x_axis", "y_axis", *GRID_COLUMNS[:-1], "alt_mean", "n2")


def ls_altitude_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season (solar longitude) by altitude climatology over all orbits.

    The season of each sample comes from its orbit's row of the orbit table,
    joined on the orbit number after deduplication.
    """
    raw = raw_samples(spark, data_dir)
    samples = distinct_samples(raw)
    orbits = read_table(spark, data_dir, "orbits").select(
        F.col("orbit").cast("int").alias("orbit"), F.nanvl(F.col("ls"), F.lit(None)).alias("ls"))
    with_ls = samples.join(orbits, "orbit", "left")
    return altitude_grid(with_ls, "ls", LS_10, extent_rows=raw)


def _pooled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = orbit_range_raw(spark, data_dir)
    y_axis = data_range_axis(raw, "alt_temp", GRID_ALT_STEP)
    kept = distinct_samples(raw).na.drop(subset=["temp", "lon", "alt_temp"])
    return pooled_and_cells(kept, "lon", LON_10, "alt_temp", y_axis)


def zonal_mean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship grid's altitude profile pooled over all longitudes,
    including samples whose longitude falls in no bin."""
    pooled = _pooled_cells(spark, data_dir).where(F.col("level") == F.lit("pooled"))
    pooled = with_series_buoyancy(pooled, [], "y_bin", "temp_mean",
                                  F.col("y_mean") * F.lit(1000.0))
    return pooled.select("y_bin", "y_mid", "temp_mean", "temp_std", "temp_count",
                         "y_mean", "n2")


def std_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled deviation per altitude bin against the unweighted mean of the
    longitude cells' deviations, from one grouping-sets aggregation."""
    both = _pooled_cells(spark, data_dir)
    is_pooled = F.col("level") == F.lit("pooled")
    per_y = both.groupBy("y_bin").agg(
        F.first("y_mid").alias("y_mid"),
        F.max(F.when(is_pooled, F.col("temp_std"))).alias("pooled_std"),
        F.avg(F.when(~is_pooled, F.col("temp_std"))).alias("cell_std_mean"),
        F.max(F.when(is_pooled, F.lit(1))).alias("_has_pooled"))
    return per_y.where(F.col("_has_pooled") == 1).select(
        "y_bin", "y_mid", "pooled_std", "cell_std_mean",
        (F.col("pooled_std") - F.col("cell_std_mean")).alias("diff"))


def grid_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship grid as one row per longitude bin of aligned arrays."""
    return to_matrix(climatology_grid(spark, data_dir), ["temp_mean", "temp_std", "n2"])


def every_nth_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every third observed longitude bin of the flagship grid."""
    grid = climatology_grid(spark, data_dir)
    return every_nth_x_bin(grid, 3).select("x_bin", "y_bin", "x_mid", "y_mid",
                                           "temp_mean", "temp_std", "n2")
