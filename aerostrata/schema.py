"""Column names and schemas of the profile tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Measured values of one profile level; all doubles.
SAMPLE_VALUES = ["alt_temp", "temp", "pressure", "lat", "lon", "lst",
                 "unixtime", "alt_den", "density"]
SAMPLE_KEY = ["orbit", "inout", "level"]
PROFILE_KEY = ["orbit", "inout"]
# Canonical column order of the sample table.
SAMPLE_COLUMNS = SAMPLE_KEY + SAMPLE_VALUES + ["datetime"]

# Column order of exported sample CSV files (no level column).
CSV_COLUMNS = ["alt_temp", "temp", "pressure", "lat", "lon", "lst", "unixtime",
               "alt_den", "density", "orbit", "inout", "datetime"]
CSV_HEADER = ",".join(CSV_COLUMNS)

# Per-file arrays of a decoded profile file.
PROFILE_ARRAYS = ["alt_temp", "temp", "pressure", "lat", "lon", "lst",
                  "unixtime", "alt_den", "density"]
LOCATION_ARRAYS = ["lat", "lon", "lst", "unixtime"]

SAMPLE_SCHEMA = T.StructType(
    [T.StructField("orbit", T.IntegerType()),
     T.StructField("inout", T.StringType()),
     T.StructField("level", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in SAMPLE_VALUES]
    + [T.StructField("datetime", T.TimestampType())])

CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in SAMPLE_VALUES]
    + [T.StructField("orbit", T.IntegerType()),
       T.StructField("inout", T.StringType()),
       T.StructField("datetime", T.TimestampType())])

PROFILE_FILE_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()),
     T.StructField("path", T.StringType()),
     T.StructField("length", T.LongType()),
     T.StructField("modified_at", T.TimestampType())]
    + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in PROFILE_ARRAYS])
