"""Right-closed bin axes.

A bin axis is a list of ascending edges ``e_0 < e_1 < ... < e_K``; bin ``i``
is the half-open interval ``(e_i, e_i+1]``. A value equal to the first edge,
beyond the last edge or missing has no bin (NULL index).

The index is computed arithmetically, so it stays inside whole-stage code
generation, and then checked against the two neighbouring edges: arithmetic
alone misplaces values lying exactly on an edge that is not representable in
binary (16.8 over ten bins of 0..24 would land in bin 7 instead of 6).

Edges may be literals or Columns, for example data-driven bounds taken from a
scalar subquery, so an axis can follow the data without collecting it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Union[float, int, Column]


def _c(x: Bound) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


@dataclass(frozen=True)
class BinAxis:
    """Ascending bin edges described by a rule rather than a list.

    kind ``"step"``: edges ``lo + i * step`` while below ``stop``
    (as ``numpy.arange``); kind ``"linear"``: ``n`` equal bins from ``lo`` to
    ``hi`` (as ``numpy.linspace``); kind ``"geometric"``: ``n`` bins with edges
    ``lo * (hi / lo) ** (i / n)``, the first and last exactly ``lo`` and ``hi``.
    """

    kind: str
    lo: Bound
    hi: Bound
    step: float | None = None
    n: int | None = None

    # -- constructors -------------------------------------------------------
    @staticmethod
    def arange(start: Bound, stop: Bound, step: float) -> "BinAxis":
        """Edges start, start+step, ... strictly below stop."""
        return BinAxis("step", start, stop, step=float(step))

    @staticmethod
    def linear(lo: Bound, hi: Bound, n_bins: int) -> "BinAxis":
        """n_bins equal-width bins over [lo, hi]."""
        return BinAxis("linear", lo, hi, n=int(n_bins))

    @staticmethod
    def geometric(lo: Bound, hi: Bound, n_bins: int) -> "BinAxis":
        """n_bins log-spaced bins between lo and hi, arithmetic midpoints."""
        return BinAxis("geometric", lo, hi, n=int(n_bins))

    # -- edges --------------------------------------------------------------
    def n_edges(self) -> Column:
        """Number of edges (an integer Column); zero-width ranges give none."""
        lo, hi = _c(self.lo), _c(self.hi)
        if self.kind == "step":
            count = F.ceil((hi - lo) / F.lit(self.step))
            return F.greatest(count, F.lit(0)).cast("int")
        return F.when(hi > lo, F.lit(self.n + 1)).otherwise(F.lit(0))

    def n_bins(self) -> Column:
        return F.greatest(self.n_edges() - 1, F.lit(0))

    def static_n_bins(self) -> int:
        """Number of bins when both bounds are literals."""
        if isinstance(self.lo, Column) or isinstance(self.hi, Column):
            raise ValueError("axis bounds are data-driven")
        if self.kind == "step":
            return max(math.ceil((self.hi - self.lo) / self.step) - 1, 0)
        return self.n if self.hi > self.lo else 0

    def edge(self, i: Column) -> Column:
        """Edge number i (0-based) as a double Column."""
        lo, hi = _c(self.lo), _c(self.hi)
        idx = i.cast("double")
        if self.kind == "step":
            return lo + idx * F.lit(self.step)
        if self.kind == "linear":
            step = (hi - lo) / F.lit(float(self.n))
            return F.when(i == F.lit(self.n), hi).otherwise(idx * step + lo)
        ratio = F.try_divide(hi, lo)
        inner = lo * F.pow(ratio, idx / F.lit(float(self.n)))
        return (F.when(i == F.lit(0), lo)
                .when(i == F.lit(self.n), hi)
                .otherwise(inner))

    def lower(self, b: Column) -> Column:
        return self.edge(b)

    def upper(self, b: Column) -> Column:
        return self.edge(b + F.lit(1))

    def mid(self, b: Column) -> Column:
        """Arithmetic midpoint of bin b."""
        return (self.edge(b) + self.edge(b + F.lit(1))) / F.lit(2.0)

    # -- assignment ---------------------------------------------------------
    def _guess(self, x: Column) -> Column:
        lo, hi = _c(self.lo), _c(self.hi)
        if self.kind == "step":
            pos = (x - lo) / F.lit(self.step)
        elif self.kind == "linear":
            pos = F.try_divide((x - lo) * F.lit(float(self.n)), hi - lo)
        else:
            pos = F.try_divide(F.log(F.try_divide(x, lo)),
                               F.log(F.try_divide(hi, lo))) * F.lit(float(self.n))
        # Clamp before the cast so that far-away values cannot overflow.
        pos = F.least(F.greatest(pos, F.lit(-2.0)), F.lit(2.0e9))
        return (F.ceil(pos) - F.lit(1)).cast("int")

    def _correct(self, x: Column, g: Column) -> Column:
        """Move the guess by one bin where the edges themselves disagree.

        The guess is off by at most one bin (rounding of the arithmetic), so
        one comparison against each neighbouring edge is exact.
        """
        up = F.when(x > self.edge(g + F.lit(1)), F.lit(1)).otherwise(F.lit(0))
        down = F.when(x <= self.edge(g), F.lit(1)).otherwise(F.lit(0))
        return g + up - down

    def _check(self, x: Column, b: Column) -> Column:
        inside = (b >= F.lit(0)) & (b < self.n_bins())
        return F.when(x.isNotNull() & ~F.isnan(x) & inside, b)

    def index(self, x: Column | str) -> Column:
        """0-based bin index of x under the right-closed rule, NULL if none."""
        x = F.col(x) if isinstance(x, str) else x
        return self._check(x, self._correct(x, self._guess(x)))

    def assign(self, df, value_col: str, name: str):
        """Add the bin index of ``value_col`` as column ``name``.

        The guess is its own projection, so the edge expressions are built
        on a column reference rather than repeated copies of the guess.
        """
        x = F.col(value_col)
        g = f"_{name}_guess"
        staged = df.withColumn(g, self._guess(x))
        return staged.withColumn(name, self._check(x, self._correct(x, F.col(g)))).drop(g)


def assign_bins(df, axis: BinAxis, value_col: str, prefix: str = "bin"):
    """Add ``{prefix}``, ``{prefix}_lo``, ``{prefix}_hi`` and ``{prefix}_mid``."""
    b = F.col(prefix)
    return (df.withColumn(prefix, axis.index(value_col))
              .withColumn(f"{prefix}_lo", F.when(b.isNotNull(), axis.lower(b)))
              .withColumn(f"{prefix}_hi", F.when(b.isNotNull(), axis.upper(b)))
              .withColumn(f"{prefix}_mid", F.when(b.isNotNull(), axis.mid(b))))


def edges_index(x: Column | str, edges: list[float]) -> Column:
    """Right-closed bin index of x for an explicit ascending edge list.

    The comparison tree is a binary search written as nested CASE
    expressions: log2(len(edges)) comparisons per value, inside generated
    code, for edge lists that follow no rule.
    """
    x = F.col(x) if isinstance(x, str) else x
    e = [float(v) for v in edges]
    if len(e) < 2 or any(b <= a for a, b in zip(e, e[1:])):
        raise ValueError("need at least two strictly ascending edges")

    def search(lo: int, hi: int) -> Column:
        # bins lo..hi-1; bin i is (e[i], e[i+1]]
        if hi - lo == 1:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x <= F.lit(e[mid]), search(lo, mid)).otherwise(search(mid, hi))

    inside = x.isNotNull() & ~F.isnan(x) & (x > F.lit(e[0])) & (x <= F.lit(e[-1]))
    return F.when(inside, search(0, len(e) - 1))

