"""The standard bin axes of the analyses."""

from __future__ import annotations

from aerostrata.functions.binning import BinAxis

# Altitude axes, km: arange(start, stop, step) edges with the stop excluded.
ALT_1KM = BinAxis.arange(80, 300, 1)     # edges 80, 81, ..., 299
ALT_2KM = BinAxis.arange(95, 230, 2)     # edges 95, 97, ..., 229
ALT_3KM = BinAxis.arange(100, 200, 3)    # edges 100, 103, ..., 199
ALT_5KM = BinAxis.arange(80, 300, 5)     # edges 80, 85, ..., 295

# Horizontal axes: ten equal bins over each coordinate's domain.
LON_10 = BinAxis.linear(0, 360, 10)      # longitude, degrees east
LAT_10 = BinAxis.linear(-90, 90, 10)     # latitude, degrees
LST_10 = BinAxis.linear(0, 24, 10)       # local solar time, hours
LS_10 = BinAxis.linear(0, 360, 10)       # solar longitude (season), degrees

# Step of the data-driven altitude axis of the gridded climatologies, km.
GRID_ALT_STEP = 5.0
# Number of log-spaced bins of the pressure axis.
GRID_PRESSURE_BINS = 5
