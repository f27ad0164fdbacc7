"""Moving orbit-window statistics.

The window of anchor orbit ``a`` holds the samples of orbits ``a <= orbit <
a + width``. Rather than re-scanning the samples once per anchor, samples are
first reduced to moments (count, mean, M2) per (orbit, bin); each moment row
is then fanned out to the ``width`` anchors whose window contains its orbit,
kept only where that anchor exists (an equi semi-join), and merged per
(anchor, bin) with the parallel-variance formula. The fan-out multiplies the
small per-orbit table, never the samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def orbit_bin_moments(binned: DataFrame, group: list[str]) -> DataFrame:
    """Count, mean and M2 (sum of squared deviations) of non-NULL temps per
    group; groups without a temperature are dropped."""
    t = F.col("temp")
    return (binned.groupBy(*group)
            .agg(F.count(t).alias("_n"), F.avg(t).alias("_mean"),
                 (F.var_pop(t) * F.count(t)).alias("_m2"))
            .where(F.col("_n") > 0))


def merge_moments(moments: DataFrame, group: list[str]) -> DataFrame:
    """Merge (count, mean, M2) rows per group into temp_mean, temp_std, temp_count.

    M2 = sum(M2_i + n_i (mean_i - mean)^2) with the group mean from a window
    over the same partitioning as the final aggregate (one shuffle).
    """
    w = Window.partitionBy(*group)
    n_tot = F.sum("_n").over(w)
    g_mean = F.sum(F.col("_n") * F.col("_mean")).over(w) / n_tot
    m = moments.withColumn("_gmean", g_mean)
    dev = F.col("_m2") + F.col("_n") * (F.col("_mean") - F.col("_gmean")) ** 2
    out = m.groupBy(*group).agg(
        F.sum("_n").alias("temp_count"), F.first("_gmean").alias("temp_mean"),
        F.sum(dev).alias("_m2"))
    std = F.when(F.col("temp_count") > 1,
                 F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0))
                        / (F.col("temp_count") - F.lit(1))))
    return out.withColumn("temp_std", std).drop("_m2")


def rolling_window_stats(binned: DataFrame, anchors: DataFrame, width: int,
                         group: list[str] | None = None,
                         min_count: int = 1) -> DataFrame:
    """Statistics per (group..., anchor_orbit, bin) over orbits [a, a + width).

    ``binned`` holds ``orbit``, ``bin``, ``temp`` and the group columns;
    ``anchors`` holds the group columns and ``anchor_orbit``.
    """
    group = group or []
    moments = orbit_bin_moments(binned, [*group, "orbit", "bin"])
    fanned = moments.withColumn(
        "anchor_orbit",
        F.explode(F.sequence(F.col("orbit") - F.lit(width - 1), F.col("orbit"))))
    kept = fanned.join(anchors.select(*group, "anchor_orbit"),
                       [*group, "anchor_orbit"], "left_semi")
    stats = merge_moments(kept, [*group, "anchor_orbit", "bin"])
    return stats.where(F.col("temp_count") >= F.lit(min_count))
