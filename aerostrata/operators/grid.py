"""Two-axis climatology grids.

A grid groups samples by (x bin, y bin). Its size is bounded by the two axes
(tens by tens of cells), so everything after the one aggregation -- the
vertical derivative of the cell-mean profile, pivots, slices -- runs on a
table that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.binning import BinAxis
from aerostrata.functions.physics import (MARS, Planet, buoyancy_frequency_sq,
                                          gravity, with_gradient_column)
from aerostrata.operators.binned import temp_stats


def grid_stats(samples: DataFrame, x_col: str, x_axis: BinAxis, y_col: str,
               y_axis: BinAxis, alt_col: str | None = None) -> DataFrame:
    """Per observed (x_bin, y_bin) cell: midpoints, temp_mean, temp_std,
    temp_count and y_mean (mean of the y column); with ``alt_col`` also
    alt_mean. Samples outside either axis are left out."""
    cols = [F.col(x_col).alias("_x"), F.col("temp"), F.col(y_col).alias("_y")]
    aggs = [*temp_stats(), F.avg("_y").alias("y_mean")]
    if alt_col:
        cols.append(F.col(alt_col).alias("_alt"))
        aggs.append(F.avg("_alt").alias("alt_mean"))
    binned = y_axis.assign(x_axis.assign(samples.select(*cols), "_x", "x_bin"), "_y", "y_bin")
    cells = binned_groups(binned, ["x_bin", "y_bin"], aggs)
    return cells.withColumns({"x_mid": x_axis.mid(F.col("x_bin")),
                              "y_mid": y_axis.mid(F.col("y_bin"))})


def binned_groups(binned: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate per bin keys and keep only groups whose keys are all set.

    Samples without a bin fall into NULL-keyed groups that are dropped after
    the aggregation. Filtering before it would let the optimizer copy the
    bin expressions into the pushed-down predicate and evaluate them twice.
    """
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    out = binned.groupBy(*keys).agg(*aggs, F.min(ok).alias("_keys_ok"))
    return out.where(F.col("_keys_ok")).drop("_keys_ok")


def with_series_buoyancy(df: DataFrame, partition: list[str], order: str,
                         t_col: str, z_m: Column, out: str = "n2",
                         planet: Planet = MARS) -> DataFrame:
    """N^2 of a mean profile: differentiate ``t_col`` against height ``z_m``
    (metres) along ``order`` within each ``partition`` group, with g(z).

    Without partition columns the whole table is one series: use that only
    for tables bounded by an axis, such as a pooled profile."""
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    df = with_gradient_column(df.withColumn("_z", z_m), t_col, "_z", w, "_dtdz")
    g = gravity(F.col("_z"), planet)
    return df.withColumn(out, buoyancy_frequency_sq(F.col("_dtdz"), F.col(t_col), g)).drop(
        "_z", "_dtdz")


def pooled_and_cells(samples: DataFrame, x_col: str, x_axis: BinAxis, y_col: str,
                     y_axis: BinAxis) -> DataFrame:
    """Cell statistics and the pooled profile in one aggregation.

    Grouping sets ((x_bin, y_bin), (y_bin)); ``level`` is 'cell' or 'pooled'.
    The pooled profile includes samples whose x value has no bin.
    """
    base = samples.select(F.col(x_col).alias("_x"), F.col("temp"), F.col(y_col).alias("_y"))
    binned = y_axis.assign(x_axis.assign(base, "_x", "x_bin"), "_y", "y_bin")
    binned = binned.withColumns({"_x_ok": F.col("x_bin").isNotNull(),
                                 "_y_ok": F.col("y_bin").isNotNull()})
    sets = binned.groupingSets([["x_bin", "y_bin"], ["y_bin"]], "x_bin", "y_bin").agg(
        *temp_stats(), F.avg("_y").alias("y_mean"), F.grouping_id().alias("_gid"),
        F.min(F.col("_y_ok")).alias("_y_ok"), F.min(F.col("_x_ok")).alias("_x_ok"))
    sets = sets.withColumn("level", F.when(F.col("_gid") == 0, F.lit("cell"))
                           .otherwise(F.lit("pooled")))
    keep = F.col("_y_ok") & ((F.col("level") == F.lit("pooled")) | F.col("_x_ok"))
    return sets.where(keep).drop("_gid", "_x_ok", "_y_ok").withColumn(
        "y_mid", y_axis.mid(F.col("y_bin")))


def every_nth_x_bin(grid: DataFrame, n: int = 3) -> DataFrame:
    """Cells of every n-th observed x bin (positions 0, n, 2n, ...).

    The grid is bounded by its two axes, so one window over the whole grid
    ranks the x bins without a second pass over the samples.
    """
    pos = F.dense_rank().over(Window.orderBy("x_bin")) - F.lit(1)
    return grid.withColumn("_pos", pos).where(F.col("_pos") % F.lit(n) == 0).drop("_pos")


def grid_matrix(grid: DataFrame, values: list[str]) -> DataFrame:
    """One row per x bin with arrays aligned over all observed y bins.

    Each x row collects its cells into a map; the observed y axis is the
    union of the rows' y bins, gathered by a window over the (at most one
    per x bin) rows, so holes come out as NULL without forming all x-y pairs
    or recomputing the grid.
    """
    per_x = grid.groupBy("x_bin").agg(
        F.first("x_mid").alias("x_mid"),
        F.collect_list(F.struct("y_bin", "y_mid")).alias("_ys"),
        F.map_from_entries(F.collect_list(F.struct(
            "y_bin", F.struct(*[F.col(v) for v in values])))).alias("_cells"))
    every_x = Window.partitionBy().rowsBetween(Window.unboundedPreceding,
                                               Window.unboundedFollowing)
    per_x = per_x.withColumn("_ys", F.array_sort(F.array_distinct(
        F.flatten(F.collect_list("_ys").over(every_x)))))

    def cell_value(name: str):
        return lambda y: F.try_element_at(F.col("_cells"), y["y_bin"])[name]

    return per_x.select(
        "x_bin", "x_mid",
        F.transform(F.col("_ys"), lambda y: y["y_mid"]).alias("y_mids"),
        *[F.transform(F.col("_ys"), cell_value(v)).alias(v) for v in values])
