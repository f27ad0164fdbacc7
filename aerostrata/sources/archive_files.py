"""Listing and decoding raw profile files of an archive.

Files live at ``{root}/temperature_profiles_vVVrRR/temp_{orbit}{in|out}_vVVrRR.sav``.
Listing uses Spark's ``binaryFile`` source with a name glob, so it is a
distributed file listing; file contents are read only by the decode step.
Decoding runs in ``mapInArrow``: each task turns a bounded batch of files
into rows of arrays with a caller-supplied ``decoder(bytes) -> dict``. A file
the decoder rejects comes out with every array NULL (undecodable), exactly
like a partial upload, so one bad file never fails a job.
"""

from __future__ import annotations

import fnmatch
import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.batches import split_by_size
from aerostrata.functions.names import archive_of, file_name
from aerostrata.schema import PROFILE_ARRAYS, PROFILE_FILE_SCHEMA

Decoder = Callable[[bytes], dict]


def archive_folder(version: int, revision: int) -> str:
    """Folder name of one archive version and revision (two digits each)."""
    return f"temperature_profiles_v{version:02d}r{revision:02d}"


def scan_archive(spark: SparkSession, root: str, version: int | None = None,
                 revision: int | None = None, name_glob: str = "temp_*") -> DataFrame:
    """path, modified_at, length and content of the files under ``root`` whose
    name matches ``name_glob`` (for example ``temp_[7-8][0-9][0-9]out*``),
    restricted to one archive folder when version and revision are given.
    Contents are read only by steps that select the ``content`` column."""
    base = root.rstrip("/")
    if version is not None and revision is not None:
        base = f"{base}/{archive_folder(version, revision)}"
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", name_glob)
             .option("recursiveFileLookup", "true")
             .load(base))
    return files.select("path", F.col("modificationTime").alias("modified_at"), "length",
                        "content")


def select_files(files: DataFrame, version: int, revision: int | None = None,
                 name_glob: str = "*") -> DataFrame:
    """The rows of a file table that lie in an archive folder of this version (and
    revision, if given) and whose file name matches ``name_glob``."""
    archive = archive_of(F.col("path"))
    chosen = (archive.startswith(f"v{version:02d}r") if revision is None
              else archive == f"v{version:02d}r{revision:02d}")
    return files.where(chosen & file_name(F.col("path")).rlike("^" + fnmatch.translate(name_glob)))


def list_profile_files(spark: SparkSession, root: str, version: int | None = None,
                       revision: int | None = None, name_glob: str = "temp_*") -> DataFrame:
    """The matching files without their contents."""
    return scan_archive(spark, root, version, revision, name_glob).drop("content")


def _as_list(values) -> list[float] | None:
    if values is None:
        return None
    try:
        return [float(v) for v in values]
    except TypeError:
        return [float(values)]


def arrays_of(decoded: dict) -> dict:
    """The per-variable arrays of one decoded file.

    ``temp`` is n rows of (altitude, temperature), ``density`` m rows of
    (altitude, density), ``pressure`` n values and ``location`` holds lat,
    lon, lst and unixtime, each one value or n values.
    """
    temp = decoded.get("temp")
    dens = decoded.get("density")
    loc = decoded.get("location") or {}
    out = {
        "alt_temp": None if temp is None else [float(r[0]) for r in temp],
        "temp": None if temp is None else [float(r[1]) for r in temp],
        "pressure": _as_list(decoded.get("pressure")),
        "alt_den": None if dens is None else [float(r[0]) for r in dens],
        "density": None if dens is None else [float(r[1]) for r in dens],
    }
    for key in ("lat", "lon", "lst", "unixtime"):
        out[key] = _as_list(loc.get(key))
    return out


def decode_json(content: bytes) -> dict:
    """Decoder for profile files that hold one JSON object in UTF-8, with the
    location as ``location_info[0]``: altitude, lat, lon, lst and unixtime. A
    null number becomes NaN; content that is no complete object is an error."""
    number = lambda v: math.nan if v is None else v
    numbers = lambda v: [number(x) for x in v] if isinstance(v, list) else number(v)
    read = json.loads(content.decode("utf-8"))
    if not isinstance(read, dict):
        raise ValueError("not a JSON object")
    out = {name: None if read.get(name) is None else [numbers(pair) for pair in read[name]]
           for name in ("temp", "density")}
    out["pressure"] = None if read.get("pressure") is None else numbers(read["pressure"])
    if read.get("location_info"):
        out["location"] = dict(zip(("alt", "lat", "lon", "lst", "unixtime"),
                                   map(numbers, read["location_info"][0])))
    return out


def _decode_batches(decoder: Decoder):
    def run(batches):
        import pyarrow as pa
        list_type = pa.list_(pa.float64())
        # Decoded numbers take many times the room of the files, so few are held at once.
        for batch in split_by_size(batches, "content"):
            decoded = []
            for content in batch.column("content").to_pylist():
                try:
                    decoded.append(arrays_of(decoder(bytes(content))))
                except Exception:  # an unreadable file is reported as undecodable
                    decoded.append({k: None for k in PROFILE_ARRAYS})
            cols = {name: batch.column(name) for name in ("file_id", "path", "length",
                                                           "modified_at")}
            # Arrow arrays built from Python floats keep NaN as NaN (pandas
            # would turn it into a missing value).
            for k in PROFILE_ARRAYS:
                cols[k] = pa.array([d[k] for d in decoded], type=list_type, from_pandas=False)
            yield pa.RecordBatch.from_pydict(cols)
    return run


def decode_profile_files(scanned: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode scanned files into the decoded-file table (one row per file).

    ``scanned`` comes from ``scan_archive``; contents are read and decoded by
    the tasks and never pass through the driver. Files without a ``file_id`` get
    a hash of path and modification time, stable across re-listings. A task decodes
    about 1 MB of contents at a time, however many files it reads.
    """
    files = scanned
    if "file_id" not in scanned.columns:
        files = scanned.withColumn("file_id", F.xxhash64("path", "modified_at"))
    return files.select("file_id", "path", "length", "modified_at", "content").mapInArrow(
        _decode_batches(decoder), PROFILE_FILE_SCHEMA)
