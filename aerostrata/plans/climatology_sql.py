"""Reference SQL (DuckDB dialect) for the gridded climatologies.

Edges come from explicit tables: the data-driven altitude edges lo + 5k
strictly below hi, and ten equal x bins whose last edge is exactly the top of
the domain. Cell buoyancy uses lag/lead over the cell-mean profile.
"""

from aerostrata.plans.samples_sql import DISTINCT_SAMPLES


def _grid_sql(x_col: str, x_lo: str, x_hi: str, where: str, source: str = "s") -> str:
    return f"""
WITH {DISTINCT_SAMPLES},
f AS (SELECT * FROM {source} WHERE {where}),
ext AS (SELECT min(alt_temp) AS lo, max(alt_temp) AS hi FROM f),
ye AS (SELECT i AS b, lo + i * 5e0 AS e0, lo + (i + 1) * 5e0 AS e1 FROM ext, range(0, 100000) t(i)
       WHERE lo + (i + 1) * 5e0 < hi),
xe AS (SELECT i AS b, i * ((({x_hi}) - ({x_lo})) / 10e0) + ({x_lo}) AS e0,
              CASE WHEN i = 9 THEN ({x_hi}) ELSE (i + 1) * ((({x_hi}) - ({x_lo})) / 10e0) + ({x_lo}) END AS e1
       FROM range(0, 10) t(i)),
k AS (SELECT * FROM f WHERE temp IS NOT NULL AND {x_col} IS NOT NULL AND alt_temp IS NOT NULL),
c AS (
  SELECT xe.b AS x_bin, ye.b AS y_bin, (xe.e0 + xe.e1) / 2 AS x_mid, (ye.e0 + ye.e1) / 2 AS y_mid,
         avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std, count(temp) AS temp_count,
         avg(alt_temp) AS y_mean
  FROM k JOIN xe ON k.{x_col} > xe.e0 AND k.{x_col} <= xe.e1
         JOIN ye ON k.alt_temp > ye.e0 AND k.alt_temp <= ye.e1
  GROUP BY ALL
),
g AS (
  SELECT *, 1000e0 * y_mean AS z,
    lag(1000e0 * y_mean) OVER w AS zp, lead(1000e0 * y_mean) OVER w AS zn,
    lag(temp_mean) OVER w AS tp, lead(temp_mean) OVER w AS tn,
    row_number() OVER w AS rn, count(*) OVER (PARTITION BY x_bin) AS cnt
  FROM c WINDOW w AS (PARTITION BY x_bin ORDER BY y_bin)
),
d AS (
  SELECT *,
    CASE
      WHEN rn > 1 AND rn < cnt THEN
        ((z - zp) * (z - zp) * tn + ((zn - z) * (zn - z) - (z - zp) * (z - zp)) * temp_mean
          - (zn - z) * (zn - z) * tp) / ((z - zp) * (zn - z) * ((z - zp) + (zn - z)))
      WHEN rn = 1 AND cnt > 1 THEN (tn - temp_mean) / (zn - z)
      WHEN rn = cnt AND cnt > 1 THEN (temp_mean - tp) / (z - zp)
    END AS dtdz,
    6.67408e-11 * 0.64171e24 / ((3396.2e3 + 1000e0 * y_mean) * (3396.2e3 + 1000e0 * y_mean)) AS gz,
    0.0033e0 * temp_mean * temp_mean - 0.2716e0 * temp_mean + 656.3e0 AS cp
  FROM g
)
SELECT x_bin, y_bin, x_mid, y_mid, temp_mean, temp_std, temp_count, y_mean,
       (dtdz + gz / cp) * gz / temp_mean AS n2
FROM d
"""


CLIMATOLOGY_GRID_SQL = _grid_sql("lon", "0e0", "360e0", "orbit > 700 AND orbit < 1000")
CLIMATOLOGY_GRID_LAT_SQL = _grid_sql("lat", "-90e0", "90e0", "orbit > 700 AND orbit < 1000")
CLIMATOLOGY_GRID_LST_SQL = _grid_sql("lst", "0e0", "24e0", "orbit > 700 AND orbit < 1000")
LS_ALTITUDE_GRID_SQL = _grid_sql(
    "ls", "0e0", "360e0", "true",
    source="(SELECT s.*, CASE WHEN isnan(o.ls) THEN NULL ELSE o.ls END AS ls "
           "FROM s LEFT JOIN orbits o ON o.orbit = s.orbit)")

EVERY_NTH_BIN_SQL = f"""
WITH grid AS ({CLIMATOLOGY_GRID_SQL}),
xs AS (SELECT x_bin, dense_rank() OVER (ORDER BY x_bin) - 1 AS p FROM (SELECT DISTINCT x_bin FROM grid))
SELECT x_bin, y_bin, x_mid, y_mid, temp_mean, temp_std, n2
FROM grid JOIN xs USING (x_bin) WHERE p % 3 = 0
"""

_POOLED = f"""
WITH {DISTINCT_SAMPLES},
f AS (SELECT * FROM s WHERE orbit > 700 AND orbit < 1000),
ext AS (SELECT min(alt_temp) AS lo, max(alt_temp) AS hi FROM f),
ye AS (SELECT i AS b, lo + i * 5e0 AS e0, lo + (i + 1) * 5e0 AS e1 FROM ext, range(0, 100000) t(i)
       WHERE lo + (i + 1) * 5e0 < hi),
xe AS (SELECT i AS b, i * 36e0 AS e0, CASE WHEN i = 9 THEN 360e0 ELSE (i + 1) * 36e0 END AS e1
       FROM range(0, 10) t(i)),
k AS (SELECT f.*, ye.b AS y_bin, (ye.e0 + ye.e1) / 2 AS y_mid, xe.b AS x_bin
      FROM f JOIN ye ON f.alt_temp > ye.e0 AND f.alt_temp <= ye.e1
      LEFT JOIN xe ON f.lon > xe.e0 AND f.lon <= xe.e1
      WHERE temp IS NOT NULL AND lon IS NOT NULL AND alt_temp IS NOT NULL),
pooled AS (SELECT y_bin, any_value(y_mid) AS y_mid, avg(temp) AS temp_mean,
                  stddev_samp(temp) AS temp_std, count(temp) AS temp_count, avg(alt_temp) AS y_mean
           FROM k GROUP BY y_bin),
cells AS (SELECT x_bin, y_bin, stddev_samp(temp) AS temp_std FROM k WHERE x_bin IS NOT NULL
          GROUP BY x_bin, y_bin)
"""

ZONAL_MEAN_PROFILE_SQL = _POOLED + """,
g AS (
  SELECT *, 1000e0 * y_mean AS z,
    lag(1000e0 * y_mean) OVER w AS zp, lead(1000e0 * y_mean) OVER w AS zn,
    lag(temp_mean) OVER w AS tp, lead(temp_mean) OVER w AS tn,
    row_number() OVER w AS rn, count(*) OVER () AS cnt
  FROM pooled WINDOW w AS (ORDER BY y_bin)
),
d AS (
  SELECT *,
    CASE
      WHEN rn > 1 AND rn < cnt THEN
        ((z - zp) * (z - zp) * tn + ((zn - z) * (zn - z) - (z - zp) * (z - zp)) * temp_mean
          - (zn - z) * (zn - z) * tp) / ((z - zp) * (zn - z) * ((z - zp) + (zn - z)))
      WHEN rn = 1 AND cnt > 1 THEN (tn - temp_mean) / (zn - z)
      WHEN rn = cnt AND cnt > 1 THEN (temp_mean - tp) / (z - zp)
    END AS dtdz,
    6.67408e-11 * 0.64171e24 / ((3396.2e3 + 1000e0 * y_mean) * (3396.2e3 + 1000e0 * y_mean)) AS gz,
    0.0033e0 * temp_mean * temp_mean - 0.2716e0 * temp_mean + 656.3e0 AS cp
  FROM g
)
SELECT y_bin, y_mid, temp_mean, temp_std, temp_count, y_mean, (dtdz + gz / cp) * gz / temp_mean AS n2
FROM d
"""

STD_DECOMPOSITION_SQL = _POOLED + """
SELECT p.y_bin, p.y_mid, p.temp_std AS pooled_std, avg(c.temp_std) AS cell_std_mean,
       p.temp_std - avg(c.temp_std) AS diff
FROM pooled p LEFT JOIN cells c ON c.y_bin = p.y_bin
GROUP BY p.y_bin, p.y_mid, p.temp_std
"""

CLIMATOLOGY_GRID_PRESSURE_SQL = f"""
WITH {DISTINCT_SAMPLES},
f AS (SELECT * FROM s WHERE orbit > 700 AND orbit < 1000),
ext AS (SELECT min(pressure) AS lo, max(pressure) AS hi FROM f),
edges AS (SELECT i, CASE WHEN i = 0 THEN lo WHEN i = 5 THEN hi
                         ELSE lo * pow(hi / lo, i / 5e0) END AS e FROM ext, range(0, 6) t(i)),
ye AS (SELECT a.i AS b, a.e AS e0, b.e AS e1 FROM edges a JOIN edges b ON b.i = a.i + 1),
xe AS (SELECT i AS b, i * 36e0 AS e0, CASE WHEN i = 9 THEN 360e0 ELSE (i + 1) * 36e0 END AS e1
       FROM range(0, 10) t(i)),
k AS (SELECT * FROM f WHERE temp IS NOT NULL AND lon IS NOT NULL AND pressure IS NOT NULL),
c AS (
  SELECT xe.b AS x_bin, ye.b AS y_bin, (xe.e0 + xe.e1) / 2 AS x_mid, (ye.e0 + ye.e1) / 2 AS y_mid,
         avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std, count(temp) AS temp_count,
         avg(pressure) AS y_mean, avg(alt_temp) AS alt_mean
  FROM k JOIN xe ON k.lon > xe.e0 AND k.lon <= xe.e1
         JOIN ye ON k.pressure > ye.e0 AND k.pressure <= ye.e1
  GROUP BY ALL
),
g AS (
  SELECT *, 1000e0 * alt_mean AS z,
    lag(1000e0 * alt_mean) OVER w AS zp, lead(1000e0 * alt_mean) OVER w AS zn,
    lag(temp_mean) OVER w AS tp, lead(temp_mean) OVER w AS tn,
    row_number() OVER w AS rn, count(*) OVER (PARTITION BY x_bin) AS cnt
  FROM c WINDOW w AS (PARTITION BY x_bin ORDER BY y_bin)
),
d AS (
  SELECT *,
    CASE
      WHEN rn > 1 AND rn < cnt THEN
        ((z - zp) * (z - zp) * tn + ((zn - z) * (zn - z) - (z - zp) * (z - zp)) * temp_mean
          - (zn - z) * (zn - z) * tp) / ((z - zp) * (zn - z) * ((z - zp) + (zn - z)))
      WHEN rn = 1 AND cnt > 1 THEN (tn - temp_mean) / (zn - z)
      WHEN rn = cnt AND cnt > 1 THEN (temp_mean - tp) / (z - zp)
    END AS dtdz,
    6.67408e-11 * 0.64171e24 / ((3396.2e3 + 1000e0 * alt_mean) * (3396.2e3 + 1000e0 * alt_mean)) AS gz,
    0.0033e0 * temp_mean * temp_mean - 0.2716e0 * temp_mean + 656.3e0 AS cp
  FROM g
)
SELECT x_bin, y_bin, x_mid, y_mid, temp_mean, temp_std, temp_count, y_mean, alt_mean,
       (dtdz + gz / cp) * gz / temp_mean AS n2
FROM d
"""
