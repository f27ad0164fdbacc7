"""Typed loading of exported sample CSV lines.

Exports are stored one text line per row (file_name, line_no, line). Each line
is validated and parsed with built-in expressions against a declared schema,
never an inferred one, so the whole load stays inside the JVM and splits
across tasks like any scan. Lines that do not parse are kept aside with the
reason, rather than silently dropped or turned into NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.timeutil import parse_utc
from aerostrata.schema import CSV_COLUMNS, CSV_HEADER, SAMPLE_VALUES

_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def normalized_line(line: Column) -> Column:
    """Strip one trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^\uFEFF", "")


def _missing(f: Column) -> Column:
    return (f == F.lit("")) | (F.lower(f) == F.lit("nan"))


def _double(f: Column) -> tuple[Column, Column]:
    ok = _missing(f) | f.rlike(_NUMBER)
    return F.when(~_missing(f) & ok, f.cast("double")), ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (header, blank, data, bad), ``reason`` and the typed fields.

    Fields are trimmed; empty and 'nan' fields are NULL. A data line has
    exactly the twelve header fields, numbers parse as doubles, orbit is a
    whole number ('888' or '888.0'), inout is 'i', 'o' or empty and datetime
    is 'YYYY-MM-DD HH:MM:SS[.ffffff]' in UTC.
    """
    text = normalized_line(F.col("line"))
    df = lines.withColumn("_text", text).withColumn("_f", F.split(F.col("_text"), ",", -1))
    # Trimmed fields as columns of their own, so every check below refers to
    # a column instead of repeating the split-and-trim expression.
    df = df.withColumns({f"_s_{name}": F.trim(F.get(F.col("_f"), i))
                         for i, name in enumerate(CSV_COLUMNS)})
    fields = {name: F.col(f"_s_{name}") for name in CSV_COLUMNS}

    parsed: dict[str, Column] = {}
    checks: list[tuple[str, Column]] = []
    for c in SAMPLE_VALUES:
        value, ok = _double(fields[c])
        parsed[c] = value
        checks.append((c, ok))

    orb = fields["orbit"]
    orb_num = F.when(~_missing(orb) & orb.rlike(_NUMBER), orb.cast("double"))
    orb_ok = _missing(orb) | (orb_num.isNotNull() & (orb_num == F.floor(orb_num))
                              & orb_num.between(-2**31, 2**31 - 1))
    parsed["orbit"] = F.when(orb_ok & orb_num.isNotNull(), orb_num.cast("int"))
    checks.append(("orbit", orb_ok))

    io = fields["inout"]
    io_ok = _missing(io) | io.isin("i", "o")
    parsed["inout"] = F.when(io.isin("i", "o"), io)
    checks.append(("inout", io_ok))

    dt = fields["datetime"]
    dt_val = F.when(~_missing(dt) & dt.rlike(_DATETIME), parse_utc(dt))
    dt_ok = _missing(dt) | dt_val.isNotNull()
    parsed["datetime"] = dt_val
    checks.append(("datetime", dt_ok))

    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(f"bad_{name}")).otherwise(reason)
    reason = F.when(F.size("_f") != F.lit(len(CSV_COLUMNS)), F.lit("field_count")).otherwise(reason)

    kind = (F.when(F.col("_text") == F.lit(CSV_HEADER), F.lit("header"))
            .when(F.col("_text") == F.lit(""), F.lit("blank"))
            .when(reason.isNull(), F.lit("data"))
            .otherwise(F.lit("bad")))
    record = F.struct(kind.alias("kind"), reason.alias("_reason"),
                      *[parsed[c].alias(c) for c in CSV_COLUMNS])
    # The parsed record comes out of a one-element generator: filters on its
    # fields (kind = 'data') stay above it instead of being pushed down and
    # re-evaluating every check a second time.
    out = df.select(*lines.columns, F.inline(F.array(record)))
    return out.select(*lines.columns, "kind",
                      F.when(F.col("kind") == F.lit("bad"), F.col("_reason")).alias("reason"),
                      *CSV_COLUMNS)


def typed_rows(classified: DataFrame) -> DataFrame:
    """The valid data lines in the sample-table types."""
    return (classified.where(F.col("kind") == F.lit("data"))
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    *[F.col(c) for c in CSV_COLUMNS]))


def quarantined(classified: DataFrame) -> DataFrame:
    """Lines that are neither header, blank nor valid data, with the reason."""
    return (classified.where(F.col("kind") == F.lit("bad"))
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    "reason", "line"))


def read_csv_lines(spark: SparkSession, path: str, name_glob: str = "*.csv") -> DataFrame:
    """Exported CSV files as (file_name, line_no, line) rows for ``classify_lines``.

    Large files are read in blocks by several tasks. A line's number is its
    place in its block plus the lines of the blocks before, so no task holds a
    whole file. A trailing newline does not add an empty last line.
    """
    lines = (spark.read.option("pathGlobFilter", name_glob)
             .option("recursiveFileLookup", "true").text(path, lineSep="\n")
             .select(F.col("_metadata.file_path").alias("_path"),
                     # The name comes with spaces and such as %20; a plus is a plus.
                     F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_at"))
    return lines.withColumn("_place", place).join(before, ["_path", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_place")).cast("int").alias("line_no"), "line")
