"""Missing-value handling.

Exports mark missing values as NaN. Spark counts NaN in aggregates, sorts it
above every number and propagates it through ``avg``, so every source turns
NaN into NULL before anything else sees it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NULL where the double value is NaN, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))
