"""Spark-native analytics for vertical atmospheric profiles.

The package turns per-orbit occultation profile files into one typed sample
table and computes binned mean profiles, gridded climatologies, variability,
moving orbit-window statistics, static stability and buoyancy frequency as
composable DataFrame transformations.

Layout:

* ``functions``  Column -> Column building blocks (binning, physics, names).
* ``sources``    Readers, decoders and writers for profile tables and files.
* ``operators``  DataFrame -> DataFrame transformations.
* ``plans``      End-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  Structured Streaming ingest of arriving profile files.
"""

from aerostrata.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
