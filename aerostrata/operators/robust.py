"""Iterative sigma clipping per bin.

Each round computes the mean m and sample deviation s of the values still
kept in each bin and removes every value with |T - m| > 3 s. What stays is an
interval of the bin's values, so the values themselves are counted and written
once, and a round only moves the interval's two ends. The per-group intervals
are bounded by the number of groups and are broadcast to each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.session import checkpoint_root


def _moments(weighted: DataFrame, group: list[str]) -> DataFrame:
    """Count, mean, M2 and sample deviation of values _v with weights _c."""
    first = weighted.groupBy(*group).agg(
        F.sum("_c").alias("_n"), F.sum(F.col("_c") * F.col("_v")).alias("_sv"))
    first = first.select(*group, "_n", (F.col("_sv") / F.col("_n")).alias("_m"))
    d = F.col("_v") - F.col("_m")
    second = weighted.join(F.broadcast(first), group).groupBy(*group).agg(
        F.first("_n").alias("_n"), F.first("_m").alias("_m"),
        F.sum(F.col("_c") * d * d).alias("_m2"))
    return second.withColumn("_s", F.when(F.col("_n") > 1, F.sqrt(
        F.col("_m2") / (F.col("_n") - F.lit(1)))))


def sigma_clip(binned: DataFrame, group: list[str], value: str = "temp",
               nsigma: float = 3.0) -> DataFrame:
    """Per group: clipped_mean, clipped_std, kept, removed and rounds.

    ``binned`` holds the group columns and ``value``; NULL values are ignored.
    Goes on until a round removes nothing anywhere. Every counted round removes
    at least one value, so this ends; below two values nothing is removed.
    """
    checkpoint_root(binned.sparkSession)
    vals = (binned.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
            .groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))).checkpoint()
    state = vals.groupBy(*group).agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.sum("_c").alias("_left"),
        F.sum("_c").alias("_total")).withColumns({
            "_rounds": F.lit(0), "_open": F.lit(True)}).checkpoint()

    def within(groups: DataFrame) -> DataFrame:
        return vals.join(F.broadcast(groups.select(*group, "_lo", "_hi")), group).where(
            F.col("_v").between(F.col("_lo"), F.col("_hi"))).select(*group, "_v", "_c")

    while not state.where("_open").isEmpty():
        inside = within(state.where("_open"))
        stats = _moments(inside, group).select(*group, "_m", "_s")
        outside = F.coalesce(F.abs(F.col("_v") - F.col("_m")) > F.lit(nsigma) * F.col("_s"), F.lit(False))
        kept = inside.join(F.broadcast(stats), group).where(~outside).groupBy(*group).agg(
            F.min("_v").alias("_lo2"), F.max("_v").alias("_hi2"), F.sum("_c").alias("_left2"))
        removed = F.coalesce(F.col("_left2") < F.col("_left"), F.lit(False))
        state = state.join(F.broadcast(kept), group, "left").select(
            *group, F.coalesce("_lo2", "_lo").alias("_lo"), F.coalesce("_hi2", "_hi").alias("_hi"),
            F.coalesce("_left2", "_left").alias("_left"), "_total",
            (F.col("_rounds") + removed.cast("int")).alias("_rounds"), removed.alias("_open")).checkpoint()
    out = _moments(within(state), group).join(state.select(*group, "_total", "_rounds"), group)
    return out.select(*group, F.col("_m").alias("clipped_mean"),
                      F.col("_s").alias("clipped_std"), F.col("_n").alias("kept"),
                      (F.col("_total") - F.col("_n")).alias("removed"),
                      F.col("_rounds").cast("int").alias("rounds"))
