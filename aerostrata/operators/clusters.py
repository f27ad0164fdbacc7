"""Recurring shapes of mean temperature profiles.

Each profile is reduced to its mean temperature per altitude bin, a short
fixed-length vector (one entry per bin of the axis). Bins a profile does not
cover are filled with that bin's mean over all profiles, so missing coverage
pulls a profile towards the average shape rather than towards zero.

The vectors are clustered by k-means. Where it starts follows from the profiles'
keys and not from the order or partitioning of the rows, and shapes are numbered
from the coldest to the warmest: the same profiles always get the same labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.binning import BinAxis
from aerostrata.operators.binned import with_bin
from aerostrata.schema import PROFILE_KEY
from aerostrata.sources.sinks import materialised


def profile_vectors(samples: DataFrame, axis: BinAxis) -> DataFrame:
    """One row per profile: ``shape``, its binned mean temperatures over the
    whole axis, and ``covered``, how many bins it observed."""
    n_bins = axis.static_n_bins()
    binned = with_bin(samples.where(F.col("temp").isNotNull()), axis)
    per_cell = binned.groupBy(*PROFILE_KEY, "bin").agg(F.avg("temp").alias("t"))
    bin_mean = per_cell.groupBy("bin").agg(F.avg("t").alias("t_all"))
    filler = bin_mean.agg(F.map_from_entries(F.collect_list(F.struct("bin", "t_all")))).scalar()
    per_profile = per_cell.groupBy(*PROFILE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "t"))).alias("_m"),
        F.count(F.lit(1)).alias("covered"))
    per_profile = per_profile.withColumn("_fill", filler)
    shape = F.transform(F.sequence(F.lit(0), F.lit(n_bins - 1)),
                        lambda b: F.coalesce(F.try_element_at(F.col("_m"), b),
                                             F.try_element_at(F.col("_fill"), b),
                                             F.lit(0.0)))
    return per_profile.select(*PROFILE_KEY, "covered", shape.alias("shape"))


def _square_distance(shape: Column, centre: Column) -> Column:
    return F.aggregate(F.zip_with(shape, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda total, x: total + x)


def _constant(values: list[float]) -> Column:
    """An array of numbers as one expression, however long."""
    return F.expr(f"array({', '.join(f'{float(x)!r}D' for x in values)})")


def _nearest(centres: list[list[float]]) -> Column:
    """The least (distance squared, cluster, centre) of ``shape`` to all centres."""
    return F.array_min(F.array(*(F.struct(
        _square_distance(F.col("shape"), _constant(centre)).alias("square"),
        F.lit(k).alias("cluster"), _constant(centre).alias("centre")) for k, centre in enumerate(centres))))


def _first_centres(vectors: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Profiles drawn one by one, each the likelier the farther it is from those
    drawn before (by the square); chance comes from a hash of the profile's key."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), *PROFILE_KEY), F.lit(1 << 40)) + 1) / ((1 << 40) + 1.0)
    centres: list[list[float]] = []
    while len(centres) < k:
        away = _nearest(centres)["square"] if centres else F.lit(1.0)
        race = vectors.withColumn("_away", away).where("_away > 0")
        drawn = race.agg(F.min_by("shape", F.struct(-F.log(chance) / F.col("_away"), *PROFILE_KEY))).first()[0]
        if drawn is None:  # fewer different shapes than clusters
            break
        centres.append(drawn)
    return centres


def cluster_profiles(samples: DataFrame, axis: BinAxis, k: int = 4, seed: int = 7,
                     max_iter: int = 30, close: float = 1e-4) -> DataFrame:
    """Assign each profile to one of ``k`` shapes.

    Returns orbit, inout, cluster, covered (bins observed), distance to the
    cluster centre (K) and the centre profile as an array over the axis. Centres
    move until none moves by more than ``close`` kelvin, ``max_iter`` times at most.
    """
    # k-means passes over its input once per iteration: materialise the
    # per-profile vectors (one short row per profile) instead of re-running
    # the deduplication and binning every pass.
    vectors = materialised(profile_vectors(samples, axis), "profile-shapes")
    centres = _first_centres(vectors, k, seed)
    if not centres:
        return vectors.select(*PROFILE_KEY, F.lit(0).alias("cluster"), "covered", F.lit(0.0).alias("distance"),
                              F.col("shape").alias("centre"))
    for _ in range(max_iter):
        members = vectors.select("shape", _nearest(centres)["cluster"].alias("cluster")).select(
            "cluster", F.posexplode("shape"))
        before, centres = centres, [list(centre) for centre in centres]
        for row in members.groupBy("cluster", "pos").agg(F.avg("col").alias("mean")).collect():
            centres[row["cluster"]][row["pos"]] = row["mean"]
        if all(abs(a - b) <= close for old, new in zip(before, centres) for a, b in zip(old, new)):
            break
    near = vectors.withColumn("near", _nearest(sorted(centres, key=sum)))
    return near.select(*PROFILE_KEY, "near.cluster", "covered", F.sqrt("near.square").alias("distance"), "near.centre")
