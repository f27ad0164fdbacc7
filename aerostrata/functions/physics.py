"""Thermodynamics of a vertical profile as Column expressions.

Planet constants default to Mars and can be replaced through ``Planet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Planet:
    """Constants of the gravity model g(z) = G M / (R + z)^2."""

    grav_const: float = 6.67408e-11   # G, m^3 kg^-1 s^-2
    mass: float = 0.64171e24          # planet mass, kg
    radius: float = 3396.2e3          # mean radius, m
    surface_g: float = 3.81           # constant-gravity alternative, m s^-2


MARS = Planet()


def gravity(z_m: Column, planet: Planet = MARS) -> Column:
    """Gravitational acceleration at height z (metres above the surface)."""
    r = F.lit(planet.radius) + z_m
    return F.lit(planet.grav_const * planet.mass) / (r * r)


def specific_heat(t: Column) -> Column:
    """Specific heat at constant pressure of the upper atmosphere, J/(kg K).

    Quadratic fit in temperature: cp = 0.0033 T^2 - 0.2716 T + 656.3.
    """
    return F.lit(0.0033) * t * t - F.lit(0.2716) * t + F.lit(656.3)


def uneven_gradient(value: Column | str, coord: Column | str,
                    window: WindowSpec) -> Column:
    """d(value)/d(coord) along an ordered series with uneven spacing.

    Second-order accurate inside the series, one-sided differences at both
    ends, as ``numpy.gradient(value, coord)``. With ``a`` and ``b`` the gaps
    below and above point i:

        (a^2 v[i+1] + (b^2 - a^2) v[i] - b^2 v[i-1]) / (a b (a + b))

    The ends are found from the existence of a neighbour row, not from its
    value, so a missing neighbour value gives NULL instead of switching to a
    one-sided estimate. One-point series, zero gaps and NULL inputs give NULL.

    A single expression; ``with_gradient_column`` computes the same with each
    neighbour fetched once, which is cheaper on large tables.
    """
    v = F.col(value) if isinstance(value, str) else value
    z = F.col(coord) if isinstance(coord, str) else coord
    return _gradient_formula(
        v, z, F.lag(v, 1).over(window), F.lead(v, 1).over(window),
        F.lag(z, 1).over(window), F.lead(z, 1).over(window),
        F.lag(F.lit(1), 1).over(window).isNotNull(),
        F.lead(F.lit(1), 1).over(window).isNotNull())


def _gradient_formula(v, z, v_prev, v_next, z_prev, z_next, has_prev, has_next) -> Column:
    a = z - z_prev
    b = z_next - z
    interior = F.try_divide(a * a * v_next + (b * b - a * a) * v - b * b * v_prev,
                            a * b * (a + b))
    first = F.try_divide(v_next - v, z_next - z)
    last = F.try_divide(v - v_prev, z - z_prev)
    return (F.when(has_prev & has_next, interior)
            .when(has_next, first)
            .when(has_prev, last))


def with_gradient_column(df, value: str, coord: Column | str, window: WindowSpec,
                         out: str):
    """Add ``out`` = d(value)/d(coord) along ``window`` (see uneven_gradient).

    The six neighbour values are window columns of their own, computed once
    per row, and the formula is a plain projection over them.
    """
    z = F.col(coord) if isinstance(coord, str) else coord
    n = {"_gz": z}
    staged = df.withColumns(n)
    staged = staged.withColumns({
        "_gvp": F.lag(value, 1).over(window), "_gvn": F.lead(value, 1).over(window),
        "_gzp": F.lag("_gz", 1).over(window), "_gzn": F.lead("_gz", 1).over(window),
        "_ghp": F.lag(F.lit(1), 1).over(window), "_ghn": F.lead(F.lit(1), 1).over(window),
    })
    grad = _gradient_formula(F.col(value), F.col("_gz"), F.col("_gvp"), F.col("_gvn"),
                             F.col("_gzp"), F.col("_gzn"), F.col("_ghp").isNotNull(),
                             F.col("_ghn").isNotNull())
    return staged.withColumn(out, grad).drop("_gz", "_gvp", "_gvn", "_gzp", "_gzn",
                                            "_ghp", "_ghn")


def static_stability(dtdz: Column, t: Column, g: Column) -> Column:
    """Static stability dT/dz + g / cp(T), in K per metre."""
    return dtdz + F.try_divide(g, specific_heat(t))


def buoyancy_frequency_sq(dtdz: Column, t: Column, g: Column) -> Column:
    """Squared Brunt-Vaisala frequency N^2 = (dT/dz + g/cp) g / T, in s^-2."""
    return F.try_divide(static_stability(dtdz, t, g) * g, t)
