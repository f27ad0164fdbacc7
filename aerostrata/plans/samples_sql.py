"""Reference SQL (DuckDB dialect) for the sample-table jobs.

Each constant states what one job returns, written independently of the
DataFrame code: bins come from explicit edge tables and range joins,
derivatives from window lag/lead. The views are named after the tables.
"""

# Distinct samples, NaN as NULL, as the first common table expression.
DISTINCT_SAMPLES = """
s AS (
  SELECT orbit, inout, level,
    CASE WHEN isnan(alt_temp) THEN NULL ELSE alt_temp END AS alt_temp,
    CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
    CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
    CASE WHEN isnan(lst) THEN NULL ELSE lst END AS lst,
    CASE WHEN isnan(unixtime) THEN NULL ELSE unixtime END AS unixtime,
    CASE WHEN isnan(alt_den) THEN NULL ELSE alt_den END AS alt_den,
    CASE WHEN isnan(density) THEN NULL ELSE density END AS density,
    datetime
  FROM profile_samples
  QUALIFY row_number() OVER (PARTITION BY orbit, inout, level) = 1
)"""

# Altitude edge tables: bin b is (e0, e1].
EDGES_2KM = "e2 AS (SELECT i AS bin, 95e0 + 2e0 * i AS e0, 95e0 + 2e0 * (i + 1) AS e1 FROM range(0, 67) t(i))"
EDGES_1KM = "e1k AS (SELECT i AS bin, 80e0 + 1e0 * i AS e0, 80e0 + 1e0 * (i + 1) AS e1 FROM range(0, 219) t(i))"
EDGES_3KM = "e3 AS (SELECT i AS bin, 100e0 + 3e0 * i AS e0, 100e0 + 3e0 * (i + 1) AS e1 FROM range(0, 33) t(i))"
EDGES_5KM = "e5 AS (SELECT i AS bin, 80e0 + 5e0 * i AS e0, 80e0 + 5e0 * (i + 1) AS e1 FROM range(0, 43) t(i))"

# Per-sample dT/dz along each profile (samples with altitude, level order).
GRADIENT = """
g AS (
  SELECT *, 1000e0 * alt_temp AS z,
    lag(1000e0 * alt_temp) OVER w AS zp, lead(1000e0 * alt_temp) OVER w AS zn,
    lag(temp) OVER w AS tp, lead(temp) OVER w AS tn,
    row_number() OVER w AS rn, count(*) OVER (PARTITION BY orbit, inout) AS cnt
  FROM s WHERE alt_temp IS NOT NULL
  WINDOW w AS (PARTITION BY orbit, inout ORDER BY level)
),
d AS (
  SELECT *,
    CASE
      WHEN rn > 1 AND rn < cnt THEN
        CASE WHEN (z - zp) * (zn - z) * ((z - zp) + (zn - z)) <> 0 THEN
          ((z - zp) * (z - zp) * tn + ((zn - z) * (zn - z) - (z - zp) * (z - zp)) * temp
            - (zn - z) * (zn - z) * tp) / ((z - zp) * (zn - z) * ((z - zp) + (zn - z))) END
      WHEN rn = 1 AND cnt > 1 THEN CASE WHEN zn - z <> 0 THEN (tn - temp) / (zn - z) END
      WHEN rn = cnt AND cnt > 1 THEN CASE WHEN z - zp <> 0 THEN (temp - tp) / (z - zp) END
    END AS dtdz,
    6.67408e-11 * 0.64171e24 / ((3396.2e3 + 1000e0 * alt_temp) * (3396.2e3 + 1000e0 * alt_temp)) AS gz,
    0.0033e0 * temp * temp - 0.2716e0 * temp + 656.3e0 AS cp
  FROM g
),
b AS (
  SELECT *,
    (dtdz + gz / cp) * gz / temp AS n2,
    (dtdz + 3.81e0 / cp) * 3.81e0 / temp AS n2_const,
    dtdz + gz / cp AS stability,
    dtdz + 3.81e0 / cp AS stability_const
  FROM d
)"""

SAMPLE_BUOYANCY_SQL = f"""
WITH {DISTINCT_SAMPLES}, {GRADIENT}
SELECT orbit, inout, level, alt_temp, temp, n2, n2_const FROM b
"""

VERTICAL_GRADIENT_SQL = f"""
WITH {DISTINCT_SAMPLES}, {GRADIENT}
SELECT orbit, inout, level, alt_temp, dtdz FROM b
"""

STATIC_STABILITY_SQL = f"""
WITH {DISTINCT_SAMPLES}, {GRADIENT}
SELECT orbit, inout, level, stability, stability_const FROM b
"""

BIN_PROFILE_STATS_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_2KM}
SELECT e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid, avg(alt_temp) AS alt_mean,
       avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std, count(temp) AS temp_count
FROM s JOIN e2 ON s.alt_temp > e2.e0 AND s.alt_temp <= e2.e1
GROUP BY e2.bin, e2.e0, e2.e1
"""

DENSE_BIN_PROFILE_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_2KM}
SELECT e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid, avg(alt_temp) AS alt_mean,
       avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std, count(temp) AS temp_count
FROM e2 LEFT JOIN s ON s.alt_temp > e2.e0 AND s.alt_temp <= e2.e1
GROUP BY e2.bin, e2.e0, e2.e1
"""

ASSIGN_ALTITUDE_BINS_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_3KM}
SELECT s.orbit, s.inout, s.level, s.alt_temp, e3.bin, e3.e0 AS bin_lo, e3.e1 AS bin_hi,
       (e3.e0 + e3.e1) / 2 AS bin_mid
FROM s LEFT JOIN e3 ON s.alt_temp > e3.e0 AND s.alt_temp <= e3.e1
"""

BIN_VARIABILITY_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_3KM},
st AS (
  SELECT e3.bin, (e3.e0 + e3.e1) / 2 AS bin_mid, avg(temp) AS temp_mean,
         stddev_samp(temp) AS temp_std, count(temp) AS temp_count
  FROM s JOIN e3 ON s.alt_temp > e3.e0 AND s.alt_temp <= e3.e1
  GROUP BY e3.bin, e3.e0, e3.e1 HAVING count(temp) > 0
)
SELECT *, CASE WHEN temp_mean <> 0 THEN temp_std / temp_mean END AS rel_std,
       temp_std / sqrt(temp_count) AS std_err,
       CASE WHEN temp_mean <> 0 THEN temp_std / sqrt(temp_count) / temp_mean END AS rel_err
FROM st
"""

BIN_MEDIAN_PROFILE_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_2KM}
SELECT e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid, median(temp) AS temp_median,
       count(temp) AS temp_count, min(temp) AS temp_min, max(temp) AS temp_max
FROM s JOIN e2 ON s.alt_temp > e2.e0 AND s.alt_temp <= e2.e1
WHERE temp IS NOT NULL
GROUP BY e2.bin, e2.e0, e2.e1
"""

BIN_SUMMARY_SQL = f"""
WITH {DISTINCT_SAMPLES}, {GRADIENT}, {EDGES_1KM}
SELECT (e1k.e0 + e1k.e1) / 2 AS bin_mid, count(temp) AS count,
       avg(alt_temp) AS alt_mean, median(alt_temp) AS alt_med, stddev_samp(alt_temp) AS alt_std,
       avg(temp) AS temp_mean, median(temp) AS temp_med, stddev_samp(temp) AS temp_std,
       avg(n2) AS n2_mean, median(n2) AS n2_med, stddev_samp(n2) AS n2_std,
       CASE WHEN count(temp) > 0 THEN count(*) FILTER (WHERE n2 < 0) / count(temp) END AS frac_unstab
FROM b JOIN e1k ON b.alt_temp > e1k.e0 AND b.alt_temp <= e1k.e1
GROUP BY e1k.bin, e1k.e0, e1k.e1
"""

UNSTABLE_FRACTION_SQL = f"""
WITH {DISTINCT_SAMPLES}, {GRADIENT}, {EDGES_1KM}
SELECT (e1k.e0 + e1k.e1) / 2 AS bin_mid, count(*) FILTER (WHERE n2 < 0) AS unstable,
       count(temp) AS with_temp,
       CASE WHEN count(temp) > 0 THEN count(*) FILTER (WHERE n2 < 0) / count(temp) END AS frac
FROM b JOIN e1k ON b.alt_temp > e1k.e0 AND b.alt_temp <= e1k.e1
GROUP BY e1k.bin, e1k.e0, e1k.e1
"""

RELATIVE_PERTURBATION_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_1KM},
j AS (SELECT s.*, e1k.bin, (e1k.e0 + e1k.e1) / 2 AS bin_mid
      FROM s JOIN e1k ON s.alt_temp > e1k.e0 AND s.alt_temp <= e1k.e1),
m AS (SELECT bin, avg(temp) AS bin_mean FROM j GROUP BY bin)
SELECT orbit, inout, level, bin_mid, temp, bin_mean, (temp - bin_mean) / bin_mean AS pert
FROM j JOIN m USING (bin) WHERE temp IS NOT NULL
"""

PROFILE_ANOMALIES_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_2KM},
j AS (SELECT s.*, e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid
      FROM s JOIN e2 ON s.alt_temp > e2.e0 AND s.alt_temp <= e2.e1),
m AS (SELECT bin, avg(temp) AS bin_mean, stddev_samp(temp) AS bin_std FROM j GROUP BY bin)
SELECT orbit, inout, level, alt_temp, temp, bin_mid, bin_mean, bin_std,
       (temp - bin_mean) / bin_std AS z
FROM j JOIN m USING (bin)
WHERE temp IS NOT NULL AND bin_std > 0 AND abs(temp - bin_mean) > 3 * bin_std
"""

PROFILE_STABILITY_SUMMARY_SQL = f"""
WITH {DISTINCT_SAMPLES}, {GRADIENT},
r AS (SELECT *, row_number() OVER (PARTITION BY orbit, inout ORDER BY n2, alt_temp) AS k
      FROM b WHERE n2 IS NOT NULL)
SELECT p.orbit, p.inout, count(b.n2) AS n2_samples, count(*) FILTER (WHERE b.n2 < 0) AS unstable,
       min(b.n2) AS n2_min, any_value(r.alt_temp) AS alt_at_min
FROM (SELECT DISTINCT orbit, inout FROM b) p
JOIN b ON b.orbit = p.orbit AND b.inout = p.inout
LEFT JOIN r ON r.orbit = p.orbit AND r.inout = p.inout AND r.k = 1
GROUP BY p.orbit, p.inout
"""

PROFILE_TEMPERATURE_MINIMUM_SQL = f"""
WITH {DISTINCT_SAMPLES},
ok AS (SELECT * FROM s WHERE alt_temp IS NOT NULL AND temp IS NOT NULL),
lo AS (SELECT orbit, inout, temp AS temp_min, alt_temp AS alt_at_min FROM ok
       QUALIFY row_number() OVER (PARTITION BY orbit, inout ORDER BY temp, alt_temp) = 1),
hi AS (SELECT orbit, inout, temp AS temp_max, alt_temp AS alt_at_max FROM ok
       QUALIFY row_number() OVER (PARTITION BY orbit, inout ORDER BY temp DESC, alt_temp) = 1)
SELECT orbit, inout, temp_min, alt_at_min, temp_max, alt_at_max FROM lo JOIN hi USING (orbit, inout)
"""

PROFILE_MEAN_LOCATION_SQL = f"""
WITH {DISTINCT_SAMPLES}
SELECT orbit, inout, count(*) AS samples, avg(lat) AS lat_mean, avg(lst) AS lst_mean
FROM s GROUP BY orbit, inout
"""

PROFILE_QUALITY_REPORT_SQL = f"""
WITH {DISTINCT_SAMPLES},
raw AS (SELECT orbit, inout, count(*) AS rows FROM profile_samples GROUP BY orbit, inout),
ord AS (SELECT orbit, inout, alt_temp,
               lag(alt_temp) OVER (PARTITION BY orbit, inout ORDER BY level) AS prev
        FROM s WHERE alt_temp IS NOT NULL),
rise AS (SELECT orbit, inout, bool_and(prev IS NULL OR alt_temp > prev) AS alt_rising
         FROM ord GROUP BY orbit, inout)
SELECT s.orbit, s.inout, any_value(raw.rows) AS rows, count(*) AS samples,
       count(s.alt_temp) AS temp_levels, count(s.alt_den) AS den_levels,
       count(*) FILTER (WHERE s.alt_temp IS NOT NULL AND s.temp IS NULL) AS temp_missing,
       min(s.alt_temp) AS alt_min, max(s.alt_temp) AS alt_max,
       coalesce(any_value(rise.alt_rising), true) AS alt_rising,
       min(s.datetime) AS first_time, max(s.datetime) AS last_time
FROM s JOIN raw USING (orbit, inout) LEFT JOIN rise USING (orbit, inout)
GROUP BY s.orbit, s.inout
"""

ORBIT_WINDOW_PROFILE_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_3KM}
SELECT e3.bin, (e3.e0 + e3.e1) / 2 AS alt_temp_bin, avg(alt_temp) AS alt_mean,
       avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std, count(temp) AS temp_count,
       stddev_samp(temp) / avg(temp) AS temp_rel_std
FROM s JOIN e3 ON s.alt_temp > e3.e0 AND s.alt_temp <= e3.e1
WHERE inout = 'i' AND orbit > 1675 AND orbit < 1725
GROUP BY e3.bin, e3.e0, e3.e1 HAVING count(temp) > 5
"""

FIRST_ORBITS_PROFILE_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_2KM},
m AS (SELECT min(orbit) AS m FROM s WHERE inout = 'i')
SELECT e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid, avg(temp) AS temp_mean,
       stddev_samp(temp) AS temp_std, count(temp) AS temp_count
FROM s JOIN m ON s.orbit >= m.m AND s.orbit < m.m + 20
JOIN e2 ON s.alt_temp > e2.e0 AND s.alt_temp <= e2.e1
WHERE inout = 'i'
GROUP BY e2.bin, e2.e0, e2.e1 HAVING count(temp) >= 10
"""

ROLLING_ORBIT_STATS_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_2KM},
a AS (SELECT DISTINCT orbit AS anchor_orbit FROM s WHERE inout = 'i' ORDER BY 1 LIMIT 50)
SELECT a.anchor_orbit, e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid, avg(temp) AS temp_mean,
       stddev_samp(temp) AS temp_std, count(temp) AS temp_count
FROM a JOIN s ON s.inout = 'i' AND s.orbit >= a.anchor_orbit AND s.orbit < a.anchor_orbit + 20
JOIN e2 ON s.alt_temp > e2.e0 AND s.alt_temp <= e2.e1
GROUP BY a.anchor_orbit, e2.bin, e2.e0, e2.e1 HAVING count(temp) >= 10
"""

ROLLING_ORBIT_STATS_ALL_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_2KM},
a AS (SELECT DISTINCT inout, orbit AS anchor_orbit FROM s)
SELECT a.inout, a.anchor_orbit, e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid, avg(temp) AS temp_mean,
       stddev_samp(temp) AS temp_std, count(temp) AS temp_count
FROM a JOIN s ON s.inout = a.inout AND s.orbit >= a.anchor_orbit AND s.orbit < a.anchor_orbit + 20
JOIN e2 ON s.alt_temp > e2.e0 AND s.alt_temp <= e2.e1
GROUP BY a.inout, a.anchor_orbit, e2.bin, e2.e0, e2.e1 HAVING count(temp) >= 10
"""

DIRECTION_DIFFERENCE_PROFILE_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_2KM},
st AS (
  SELECT e2.bin, (e2.e0 + e2.e1) / 2 AS bin_mid,
         avg(temp) FILTER (WHERE inout = 'i') AS in_mean,
         count(temp) FILTER (WHERE inout = 'i') AS in_count,
         avg(temp) FILTER (WHERE inout = 'o') AS out_mean,
         count(temp) FILTER (WHERE inout = 'o') AS out_count
  FROM s JOIN e2 ON s.alt_temp > e2.e0 AND s.alt_temp <= e2.e1
  GROUP BY e2.bin, e2.e0, e2.e1
)
SELECT *, in_mean - out_mean AS diff FROM st WHERE in_count > 0 OR out_count > 0
"""

CAMPAIGN_PROFILE_STATS_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_5KM}
SELECT o.campaign, e5.bin, (e5.e0 + e5.e1) / 2 AS bin_mid, avg(temp) AS temp_mean,
       stddev_samp(temp) AS temp_std, count(temp) AS temp_count,
       count(DISTINCT CASE WHEN temp IS NOT NULL THEN s.orbit || s.inout END) AS profiles
FROM s LEFT JOIN orbits o ON o.orbit = s.orbit
JOIN e5 ON s.alt_temp > e5.e0 AND s.alt_temp <= e5.e1
GROUP BY o.campaign, e5.bin, e5.e0, e5.e1 HAVING count(temp) > 0
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
WITH {DISTINCT_SAMPLES}, {EDGES_5KM}
SELECT CAST(year(datetime) AS INT) AS year, CAST(month(datetime) AS INT) AS month, e5.bin,
       (e5.e0 + e5.e1) / 2 AS bin_mid, avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std,
       count(temp) AS temp_count
FROM s JOIN e5 ON s.alt_temp > e5.e0 AND s.alt_temp <= e5.e1
WHERE datetime IS NOT NULL
GROUP BY 1, 2, e5.bin, e5.e0, e5.e1 HAVING count(temp) > 0
"""

MONTHLY_SAMPLE_COUNTS_SQL = f"""
WITH {DISTINCT_SAMPLES}
SELECT CAST(year(datetime) AS INT) AS year, CAST(month(datetime) AS INT) AS month, inout,
       count(*) AS samples, count(DISTINCT orbit) AS profiles,
       count(*) FILTER (WHERE alt_temp IS NOT NULL AND temp IS NULL) AS temp_missing
FROM s WHERE datetime IS NOT NULL GROUP BY 1, 2, 3
"""

SAMPLING_COVERAGE_SQL = f"""
WITH {DISTINCT_SAMPLES}
SELECT orbit, inout, level, lst, lat FROM s
WHERE datetime >= TIMESTAMPTZ '2015-02-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2015-03-01 00:00:00+00'
"""

COLUMN_EXTENT_SQL = f"""
WITH {DISTINCT_SAMPLES}
SELECT min(orbit) AS orbit_min, max(orbit) AS orbit_max, min(alt_temp) AS alt_min,
       max(alt_temp) AS alt_max, min(pressure) AS pressure_min, max(pressure) AS pressure_max,
       min(temp) AS temp_min, max(temp) AS temp_max, min(datetime) AS time_min,
       max(datetime) AS time_max
FROM s
"""

DEDUPLICATE_SAMPLES_SQL = f"""
WITH {DISTINCT_SAMPLES},
c AS (SELECT orbit, inout, level, count(*) AS copies FROM profile_samples GROUP BY ALL)
SELECT s.*, c.copies FROM s JOIN c USING (orbit, inout, level)
"""

DISTINCT_ORBITS_SQL = """
SELECT orbit, bool_or(inout = 'i') AS has_in, bool_or(inout = 'o') AS has_out
FROM profile_samples GROUP BY orbit
"""

FIRST_N_ORBITS_SQL = """
SELECT orbit, CAST(row_number() OVER (ORDER BY orbit) AS INT) AS rank
FROM (SELECT DISTINCT orbit FROM profile_samples WHERE inout = 'i') ORDER BY orbit LIMIT 50
"""

FIRST_N_PROFILES_SQL = """
SELECT orbit, inout, CAST(row_number() OVER (ORDER BY orbit, inout) AS INT) AS rank, samples
FROM (SELECT orbit, inout, count(DISTINCT level) AS samples FROM profile_samples GROUP BY ALL)
ORDER BY orbit, inout LIMIT 30
"""

PREVIEW_ROWS_SQL = f"""
WITH {DISTINCT_SAMPLES}
SELECT * FROM s ORDER BY orbit, inout, level LIMIT 5
"""

SORT_SAMPLES_SQL = f"""
WITH {DISTINCT_SAMPLES}
SELECT row_number() OVER (ORDER BY orbit, alt_temp NULLS LAST, inout, level) AS pos, *
FROM s
"""

ORBIT_COVERAGE_GAPS_SQL = """
SELECT CAST(orbit AS BIGINT) AS orbit, 'no_profile' AS kind FROM orbits
WHERE orbit NOT IN (SELECT orbit FROM profile_samples)
UNION ALL
SELECT DISTINCT CAST(orbit AS BIGINT), 'no_orbit_row' FROM profile_samples
WHERE orbit NOT IN (SELECT orbit FROM orbits)
"""

EXPORT_SAMPLE_CSV_SQL = f"""
WITH {DISTINCT_SAMPLES}
SELECT alt_temp, temp, pressure, lat, lon, lst, unixtime, alt_den, density, orbit, inout, datetime
FROM s
"""

STABILITY_PROFILE_SQL = f"""
WITH {DISTINCT_SAMPLES},
first AS (SELECT DISTINCT orbit FROM s WHERE inout = 'o' AND orbit BETWEEN 700 AND 899
          ORDER BY orbit LIMIT 30),
s2 AS (SELECT * FROM s WHERE inout = 'o' AND orbit IN (SELECT orbit FROM first)),
{GRADIENT.replace("FROM s WHERE", "FROM s2 WHERE")}, {EDGES_1KM},
q AS (
  SELECT (e1k.e0 + e1k.e1) / 2 AS bin_mid, count(temp) AS count,
         avg(alt_temp) AS alt_mean, median(alt_temp) AS alt_med, stddev_samp(alt_temp) AS alt_std,
         avg(temp) AS temp_mean, median(temp) AS temp_med, stddev_samp(temp) AS temp_std,
         avg(n2_const) AS n2_mean, median(n2_const) AS n2_med, stddev_samp(n2_const) AS n2_std,
         CASE WHEN count(temp) > 0 THEN count(*) FILTER (WHERE n2_const < 0) / count(temp) END
           AS frac_unstab
  FROM b JOIN e1k ON b.alt_temp > e1k.e0 AND b.alt_temp <= e1k.e1
  GROUP BY e1k.bin, e1k.e0, e1k.e1)
SELECT * FROM q WHERE count > 10 AND bin_mid < 180
"""
