"""Reference SQL (DuckDB dialect) for the profile-file and CSV jobs."""

from aerostrata.plans.samples_sql import DISTINCT_SAMPLES, EDGES_2KM

# Name fields of a relation ``src`` with a ``path`` column.
def _names(src: str) -> str:
    return f"""
SELECT *,
  CASE WHEN contains(tok, 'in') THEN 'i' WHEN contains(tok, 'out') THEN 'o' END AS inout,
  CASE WHEN contains(tok, 'in') AND regexp_matches(split_part(tok, 'i', 1), '^[0-9]{{1,9}}$')
         THEN CAST(split_part(tok, 'i', 1) AS INT)
       WHEN NOT contains(tok, 'in') AND contains(tok, 'out')
            AND regexp_matches(split_part(tok, 'o', 1), '^[0-9]{{1,9}}$')
         THEN CAST(split_part(tok, 'o', 1) AS INT) END AS orbit,
  CAST(NULLIF(regexp_extract(file_name, '^.*v([0-9]{{2}})r([0-9]{{2}})', 1), '') AS INT) AS version,
  CAST(NULLIF(regexp_extract(file_name, '^.*v([0-9]{{2}})r([0-9]{{2}})', 2), '') AS INT) AS revision,
  NULLIF(regexp_extract(path, 'temperature_profiles_(v[0-9]{{2}}r[0-9]{{2}})/[^/]*$', 1), '') AS archive
FROM (SELECT *, split_part(file_name, '_', 2) AS tok
      FROM (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM {src}))"""


NAMED_FILES = f"nf AS ({_names('profile_files')})"

PARSE_PROFILE_NAME_SQL = f"""
SELECT path, file_name, orbit, inout, version, revision
FROM ({_names('(SELECT DISTINCT path FROM profile_files)')})
"""

SCAN_PROFILE_FILES_SQL = f"""
WITH {NAMED_FILES},
l AS (SELECT * FROM nf QUALIFY row_number() OVER (PARTITION BY path
      ORDER BY modified_at DESC, file_id DESC) = 1)
SELECT archive, count(*) AS files,
       count(*) FILTER (WHERE file_name GLOB 'temp_[7-8][0-9][0-9]out*') AS matching,
       sum(length) AS bytes
FROM l WHERE archive IS NOT NULL GROUP BY archive
"""

DUPLICATE_DELIVERIES_SQL = """
WITH r AS (
  SELECT path, modified_at,
         struct_pack(length := length, a := alt_temp, t := temp, p := pressure, la := lat,
                     lo := lon, ls := lst, u := unixtime, ad := alt_den, d := density) AS c
  FROM profile_files),
f AS (SELECT *, first_value(c) OVER (PARTITION BY path ORDER BY modified_at) AS c0 FROM r)
SELECT path, count(*) AS deliveries, min(modified_at) AS first_at, max(modified_at) AS last_at,
       bool_and(c IS NOT DISTINCT FROM c0) AS same_content
FROM f GROUP BY path HAVING count(*) >= 2
"""

FILE_ARRIVAL_LATENCY_SQL = f"""
WITH {NAMED_FILES},
o AS (SELECT archive, modified_at,
             list_min(list_filter(unixtime, lambda x: NOT isnan(x))) AS obs FROM nf),
l AS (SELECT archive, (epoch_us(modified_at) / 1e6 - obs) / 3600e0 AS latency_h
      FROM o WHERE obs IS NOT NULL)
SELECT archive, count(*) AS files, count(*) FILTER (WHERE latency_h > 720) AS late_files,
       max(latency_h) AS max_latency_h, median(latency_h) AS median_latency_h
FROM l GROUP BY archive
"""

ARCHIVE_INVENTORY_SQL = f"""
WITH {NAMED_FILES},
per AS (SELECT archive, count(DISTINCT path) AS files,
               count(DISTINCT CASE WHEN orbit IS NOT NULL AND inout IS NOT NULL
                                   THEN orbit || inout END) AS profiles,
               min(modified_at) AS first_at, max(modified_at) AS last_at
        FROM nf WHERE archive IS NOT NULL GROUP BY archive)
SELECT r.archive, r.status, r.released_at, coalesce(per.files, 0) AS files,
       coalesce(per.profiles, 0) AS profiles, per.first_at, per.last_at
FROM archive_revisions r LEFT JOIN per USING (archive)
"""

PROFILE_FILE_VALIDATION_SQL = f"""
WITH {NAMED_FILES}
SELECT file_id, path,
  (alt_temp IS NOT NULL OR temp IS NOT NULL OR pressure IS NOT NULL OR lat IS NOT NULL
   OR lon IS NOT NULL OR lst IS NOT NULL OR unixtime IS NOT NULL OR alt_den IS NOT NULL
   OR density IS NOT NULL) AS decodable,
  coalesce(orbit IS NOT NULL AND inout IS NOT NULL, false) AS name_ok,
  CAST(len(temp) AS INT) AS n, CAST(len(density) AS INT) AS m,
  coalesce(alt_temp IS NOT NULL AND temp IS NOT NULL AND pressure IS NOT NULL
           AND len(alt_temp) = len(temp) AND len(pressure) = len(temp), false) AS temp_ok,
  coalesce(lat IS NOT NULL AND lon IS NOT NULL AND lst IS NOT NULL AND unixtime IS NOT NULL
           AND (len(lat) = 1 OR len(lat) = len(temp)) AND (len(lon) = 1 OR len(lon) = len(temp))
           AND (len(lst) = 1 OR len(lst) = len(temp))
           AND (len(unixtime) = 1 OR len(unixtime) = len(temp)), false) AS location_ok,
  coalesce(alt_den IS NOT NULL AND density IS NOT NULL AND len(alt_den) = len(density), false)
    AS density_ok,
  CAST(coalesce(len(list_filter(temp, lambda x: isnan(x))), 0) AS INT) AS nan_temps
FROM nf
"""

REVISION_CHANGES_SQL = f"""
WITH {NAMED_FILES},
ok AS (SELECT * FROM nf WHERE version = 1 AND orbit IS NOT NULL AND inout IS NOT NULL
       AND temp IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1),
r AS (SELECT * FROM ok WHERE revision IN (0, 1)
      QUALIFY row_number() OVER (PARTITION BY orbit, inout, revision
                                 ORDER BY modified_at DESC, file_id DESC) = 1),
p0 AS (SELECT orbit, inout, unnest(temp) AS v, generate_subscripts(temp, 1) AS i FROM r WHERE revision = 0),
p1 AS (SELECT orbit, inout, unnest(temp) AS v, generate_subscripts(temp, 1) AS i FROM r WHERE revision = 1),
pairs AS (SELECT orbit, inout, p0.v AS a, p1.v AS b FROM p0 JOIN p1 USING (orbit, inout, i)),
agg AS (SELECT orbit, inout,
               count(*) FILTER (WHERE NOT (a IS NOT DISTINCT FROM b OR (isnan(a) AND isnan(b))))
                 AS changed,
               max(abs(a - b)) FILTER (WHERE NOT isnan(a) AND NOT isnan(b)) AS max_abs_change
        FROM pairs GROUP BY orbit, inout)
SELECT r0.orbit, r0.inout, CAST(len(r0.temp) AS INT) AS r0_levels,
       CAST(len(r1.temp) AS INT) AS r1_levels, coalesce(agg.changed, 0) AS changed,
       agg.max_abs_change
FROM r r0 JOIN r r1 ON r0.orbit = r1.orbit AND r0.inout = r1.inout
  AND r0.revision = 0 AND r1.revision = 1
LEFT JOIN agg ON agg.orbit = r0.orbit AND agg.inout = r0.inout
"""


def _flatten(src: str, keep: str) -> str:
    """One row per level of each file of ``src`` (NaN as NULL)."""
    def nn(e: str) -> str:
        return f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END"

    def loc(c: str) -> str:
        return nn(f"CASE WHEN len({c}) = 1 THEN CASE WHEN i < coalesce(len(temp), 0) "
                  f"THEN {c}[1] END ELSE {c}[i + 1] END")
    return f"""
SELECT {keep}, CAST(i AS INT) AS level,
  {nn('alt_temp[i + 1]')} AS alt_temp, {nn('temp[i + 1]')} AS temp,
  {nn('pressure[i + 1]')} AS pressure, {loc('lat')} AS lat, {loc('lon')} AS lon,
  {loc('lst')} AS lst, {loc('unixtime')} AS unixtime,
  {nn('alt_den[i + 1]')} AS alt_den, {nn('density[i + 1]')} AS density,
  CAST(make_timestamp(CAST(trunc({loc('unixtime')} * 1e6) AS BIGINT)) AS TIMESTAMPTZ) AS datetime
FROM {src}, range(0, greatest(coalesce(len(temp), 0), coalesce(len(density), 0))) t(i)"""


_DECODABLE = """(alt_temp IS NOT NULL OR temp IS NOT NULL OR pressure IS NOT NULL
  OR lat IS NOT NULL OR lon IS NOT NULL OR lst IS NOT NULL OR unixtime IS NOT NULL
  OR alt_den IS NOT NULL OR density IS NOT NULL)"""

INGEST_PROFILE_ARCHIVE_SQL = f"""
WITH {NAMED_FILES},
l AS (SELECT * FROM nf WHERE archive = 'v01r00'
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1)
{_flatten(f"(SELECT * FROM l WHERE {_DECODABLE})", "path, orbit, inout")}
"""

_WINNERS = f"""
{NAMED_FILES},
w AS (SELECT * FROM nf WHERE version = 1 AND orbit IS NOT NULL AND inout IS NOT NULL
      AND {_DECODABLE}
      QUALIFY row_number() OVER (PARTITION BY orbit, inout
                                 ORDER BY revision DESC, modified_at DESC, file_id DESC) = 1),
wr AS ({_flatten('w', 'orbit, inout, revision')})"""

INCREMENTAL_PROFILE_INGEST_SQL = f"""
WITH {_WINNERS}
SELECT orbit, inout, level, revision, alt_temp, temp, pressure, lat, lon, lst, unixtime,
       alt_den, density, datetime FROM wr
"""

STREAMING_BIN_STATS_SQL = f"""
WITH {_WINNERS}, {EDGES_2KM}
SELECT e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid, avg(alt_temp) AS alt_mean,
       avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std, count(temp) AS temp_count
FROM wr JOIN e2 ON wr.alt_temp > e2.e0 AND wr.alt_temp <= e2.e1
GROUP BY e2.bin, e2.e0, e2.e1
"""

MERGE_PROFILE_REVISIONS_SQL = f"""
WITH {DISTINCT_SAMPLES}, {_WINNERS}
SELECT orbit, inout, level, alt_temp, temp, pressure, lat, lon, lst, unixtime, alt_den, density,
       datetime, false AS from_file
FROM s WHERE (orbit, inout) NOT IN (SELECT (orbit, inout) FROM w)
UNION ALL
SELECT orbit, inout, level, alt_temp, temp, pressure, lat, lon, lst, unixtime, alt_den, density,
       datetime, true FROM wr
"""

STREAMING_MONTHLY_PROFILE_COUNTS_SQL = f"""
WITH {NAMED_FILES},
o AS (SELECT path, orbit, inout, modified_at, file_id,
             list_min(list_filter(unixtime, lambda x: NOT isnan(x))) AS obs
      FROM nf WHERE version = 1 AND orbit IS NOT NULL AND inout IS NOT NULL),
f AS (SELECT *, CAST(make_timestamp(CAST(trunc(obs * 1e6) AS BIGINT)) AS TIMESTAMPTZ) AS t
      FROM o WHERE obs IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at, file_id) = 1)
SELECT CAST(year(t) AS INT) AS year, CAST(month(t) AS INT) AS month,
       count(DISTINCT orbit || inout) AS profiles, count(DISTINCT path) AS files
FROM f GROUP BY 1, 2
"""

_HEADER = "alt_temp,temp,pressure,lat,lon,lst,unixtime,alt_den,density,orbit,inout,datetime"

_CSV_PARSE = f"""
c0 AS (SELECT file_name, line_no, line,
              regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') AS x
       FROM csv_lines),
c1 AS (SELECT *, string_split(x, ',') AS f FROM c0),
c2 AS (SELECT *, len(f) AS nf,
         list_transform(f, lambda v: trim(v)) AS t FROM c1),
c3 AS (SELECT *,
         list_transform(t, lambda v: CASE WHEN v = '' OR lower(v) = 'nan' THEN NULL ELSE v END) AS u
       FROM c2),
c4 AS (SELECT file_name, line_no, x, nf,
         u[1] AS s1, u[2] AS s2, u[3] AS s3, u[4] AS s4, u[5] AS s5, u[6] AS s6, u[7] AS s7,
         u[8] AS s8, u[9] AS s9, u[10] AS s10, u[11] AS s11, u[12] AS s12 FROM c3),
c5 AS (SELECT *,
         x = '{_HEADER}' AS is_header, x = '' AS is_blank,
         nf = 12
         AND (s1 IS NULL OR TRY_CAST(s1 AS DOUBLE) IS NOT NULL)
         AND (s2 IS NULL OR TRY_CAST(s2 AS DOUBLE) IS NOT NULL)
         AND (s3 IS NULL OR TRY_CAST(s3 AS DOUBLE) IS NOT NULL)
         AND (s4 IS NULL OR TRY_CAST(s4 AS DOUBLE) IS NOT NULL)
         AND (s5 IS NULL OR TRY_CAST(s5 AS DOUBLE) IS NOT NULL)
         AND (s6 IS NULL OR TRY_CAST(s6 AS DOUBLE) IS NOT NULL)
         AND (s7 IS NULL OR TRY_CAST(s7 AS DOUBLE) IS NOT NULL)
         AND (s8 IS NULL OR TRY_CAST(s8 AS DOUBLE) IS NOT NULL)
         AND (s9 IS NULL OR TRY_CAST(s9 AS DOUBLE) IS NOT NULL)
         AND (s10 IS NULL OR (TRY_CAST(s10 AS DOUBLE) IS NOT NULL
                              AND TRY_CAST(s10 AS DOUBLE) = floor(TRY_CAST(s10 AS DOUBLE))
                              AND abs(TRY_CAST(s10 AS DOUBLE)) < 2e9))
         AND (s11 IS NULL OR s11 IN ('i', 'o'))
         AND (s12 IS NULL OR (regexp_matches(s12, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?$')
                              AND TRY_CAST(s12 AS TIMESTAMP) IS NOT NULL)) AS is_good
       FROM c4)"""

CSV_VALIDATION_REPORT_SQL = f"""
WITH {_CSV_PARSE}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) FILTER (WHERE NOT is_header AND NOT is_blank AND is_good) AS good_lines,
       count(*) FILTER (WHERE NOT is_header AND NOT is_blank AND NOT is_good) AS bad_lines
FROM c5 GROUP BY file_name
"""

_CSV_ROWS = f"""
csv_rows AS (
  SELECT file_name, CAST(line_no AS INT) AS line_no,
         CAST(s1 AS DOUBLE) AS alt_temp, CAST(s2 AS DOUBLE) AS temp, CAST(s3 AS DOUBLE) AS pressure,
         CAST(s4 AS DOUBLE) AS lat, CAST(s5 AS DOUBLE) AS lon, CAST(s6 AS DOUBLE) AS lst,
         CAST(s7 AS DOUBLE) AS unixtime, CAST(s8 AS DOUBLE) AS alt_den,
         CAST(s9 AS DOUBLE) AS density, CAST(CAST(s10 AS DOUBLE) AS INT) AS orbit,
         s11 AS inout, CAST(CAST(s12 AS TIMESTAMP) AS TIMESTAMPTZ) AS datetime
  FROM c5 WHERE NOT is_header AND NOT is_blank AND is_good)"""

LOAD_SAMPLE_CSV_SQL = f"""
WITH {_CSV_PARSE}, {_CSV_ROWS}
SELECT * FROM csv_rows
"""

UNION_PROFILE_TABLES_SQL = f"""
WITH {_CSV_PARSE}, {_CSV_ROWS}
SELECT 'samples' AS source, orbit, inout, level,
  CASE WHEN isnan(alt_temp) THEN NULL ELSE alt_temp END AS alt_temp,
  CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
  CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
  CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
  CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
  CASE WHEN isnan(lst) THEN NULL ELSE lst END AS lst,
  CASE WHEN isnan(unixtime) THEN NULL ELSE unixtime END AS unixtime,
  CASE WHEN isnan(alt_den) THEN NULL ELSE alt_den END AS alt_den,
  CASE WHEN isnan(density) THEN NULL ELSE density END AS density, datetime
FROM profile_samples
UNION ALL
SELECT 'csv', orbit, inout, NULL, alt_temp, temp, pressure, lat, lon, lst, unixtime, alt_den,
       density, datetime FROM csv_rows
"""
