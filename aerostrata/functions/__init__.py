"""Column -> Column building blocks."""

from aerostrata.functions.binning import BinAxis
from aerostrata.functions.cleaning import nan_to_null
from aerostrata.functions.physics import (buoyancy_frequency_sq, gravity,
                                          specific_heat, static_stability,
                                          uneven_gradient)

__all__ = ["BinAxis", "nan_to_null", "buoyancy_frequency_sq", "gravity",
           "specific_heat", "static_stability", "uneven_gradient"]
