"""Reference SQL (DuckDB dialect) for the profile and data-quality jobs."""

from __future__ import annotations

from wakeline.plans.voyages_sql import CURRENT_REPORTS

REPORT_SHAPE_SQL = "SELECT count(*) AS n_rows, 18 AS n_columns FROM ais_reports"

DISTINCT_NAMES_SQL = """
SELECT count(DISTINCT VesselName) AS names,
       count(DISTINCT VesselName) + max(CASE WHEN VesselName IS NULL THEN 1 ELSE 0 END) AS names_with_null
FROM ais_reports"""

DISTINCT_SHIPS_SQL = f"""WITH {CURRENT_REPORTS}
SELECT file_day, count(*) AS reports, count(DISTINCT MMSI) AS ships, count(DISTINCT VesselName) AS names,
       count(DISTINCT VesselName) + max(CASE WHEN VesselName IS NULL THEN 1 ELSE 0 END) AS names_with_null
FROM cur GROUP BY file_day"""


def histogram_sql(source: str, bins: int, keep_empty: bool = False) -> str:
    """Equal-width bins of column x of ``source`` (a query yielding non-NULL x)."""
    body = f"""WITH v AS ({source}),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
h AS (
  SELECT CASE WHEN b.lo = b.hi THEN 0 ELSE least(CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / {bins})) AS INTEGER), {bins - 1}) END AS bin,
         count(*) AS count
  FROM v, b GROUP BY 1
)"""
    if keep_empty:
        return body + f""",
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}), b WHERE b.lo < b.hi
         UNION ALL SELECT 0 FROM b WHERE b.lo = b.hi)
SELECT grid.bin, b.lo + grid.bin * ((b.hi - b.lo) / {bins}) AS lower, CAST(coalesce(h.count, 0) AS BIGINT) AS count
FROM grid CROSS JOIN b LEFT JOIN h USING (bin)"""
    return body + f"""
SELECT h.bin, b.lo + h.bin * ((b.hi - b.lo) / {bins}) AS lower, h.count FROM h, b"""


SPEED_HISTOGRAM_SQL = histogram_sql("SELECT SOG AS x FROM ais_reports WHERE SOG >= 0", 30)
TYPE_HISTOGRAM_SQL = histogram_sql("SELECT CAST(VesselType AS DOUBLE) AS x FROM ais_reports WHERE VesselType IS NOT NULL", 30)

CONSOLIDATED_REPORTS = f"""{CURRENT_REPORTS},
training AS (
  SELECT VesselType, CAST(VesselType AS VARCHAR) AS label, LAT, LON, SOG, Heading FROM cur
  WHERE file_day BETWEEN DATE '2019-01-01' AND DATE '2019-01-05' AND VesselType IN (30, 35, 37, 51)
)"""

CONSOLIDATE_REPORT_DAYS_SQL = f"WITH {CONSOLIDATED_REPORTS} SELECT * FROM training"

SPEED_HISTOGRAM_FIVE_DAYS_SQL = histogram_sql(
    f"WITH {CONSOLIDATED_REPORTS} SELECT SOG AS x FROM training WHERE SOG >= 0", 10, keep_empty=True
)

DENSITY_RASTER_SQL = """WITH p AS (SELECT LAT, LON FROM ais_reports WHERE LAT IS NOT NULL AND LON IS NOT NULL),
b AS (SELECT min(LAT) AS lat_lo, max(LAT) AS lat_hi, min(LON) AS lon_lo, max(LON) AS lon_hi FROM p),
c AS (
  SELECT CASE WHEN lon_lo = lon_hi THEN 0 ELSE least(CAST(floor((LON - lon_lo) / ((lon_hi - lon_lo) / 150)) AS INTEGER), 149) END AS bx,
         CASE WHEN lat_lo = lat_hi THEN 0 ELSE least(CAST(floor((LAT - lat_lo) / ((lat_hi - lat_lo) / 150)) AS INTEGER), 149) END AS by_,
         count(*) AS num_reports
  FROM p, b GROUP BY 1, 2
)
SELECT lon_lo + bx * ((lon_hi - lon_lo) / 150) AS lon_raster, lat_lo + by_ * ((lat_hi - lat_lo) / 150) AS lat_raster,
       num_reports
FROM c, b"""

RASTER_BBOX_SQL = f"""SELECT min(lon_raster) AS minLon, min(lat_raster) AS minLat, max(lon_raster) AS maxLon,
       max(lat_raster) AS maxLat FROM ({DENSITY_RASTER_SQL})"""

CLASS_SHARES_SQL = f"""WITH {CONSOLIDATED_REPORTS},
grid AS (SELECT unnest([30, 35, 37, 51]) AS VesselType),
cnt AS (SELECT VesselType, count(*) AS reports FROM training GROUP BY 1),
j AS (SELECT g.VesselType, t.type_name, CAST(coalesce(cnt.reports, 0) AS BIGINT) AS reports
      FROM grid g LEFT JOIN vessel_types t ON t.type_code = g.VesselType LEFT JOIN cnt USING (VesselType))
SELECT *, CASE WHEN sum(reports) OVER () > 0 THEN reports / sum(reports) OVER () END AS share FROM j"""

TOP_REPORTS_SQL = f"""WITH {CONSOLIDATED_REPORTS}
SELECT CAST(row_number() OVER (ORDER BY VesselType DESC, LAT NULLS FIRST, LON NULLS FIRST, SOG NULLS FIRST,
       Heading NULLS FIRST) AS INTEGER) AS rank, VesselType, LAT, LON, SOG, Heading
FROM training WHERE VesselType IN (37, 51)
ORDER BY rank LIMIT 6"""

DUPLICATE_REPORTS_SQL = """WITH d AS (SELECT *, count(*) AS copies FROM ais_reports GROUP BY ALL)
SELECT delivery_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM d GROUP BY delivery_id"""

LATE_REPORTS_SQL = """WITH r AS (
  SELECT delivery_id, DATE '1970-01-01' + CAST(floor(epoch_us(BaseDateTime) / 86400000000) AS INTEGER) AS day
  FROM ais_reports)
SELECT d.delivery_id, d.src_file, d.file_day, count(r.day) AS rows,
       count(r.day) - count(*) FILTER (WHERE r.day < d.file_day) - count(*) FILTER (WHERE r.day > d.file_day) AS on_day,
       count(*) FILTER (WHERE r.day < d.file_day) AS earlier_day,
       count(*) FILTER (WHERE r.day > d.file_day) AS later_day
FROM file_deliveries d LEFT JOIN r USING (delivery_id)
GROUP BY d.delivery_id, d.src_file, d.file_day"""

DELIVERY_ROW_CHECK_SQL = """WITH landed AS (SELECT delivery_id, count(*) AS n FROM ais_reports GROUP BY 1),
d AS (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY delivered_at DESC, delivery_id DESC) AS rk
      FROM file_deliveries)
SELECT d.delivery_id, d.src_file, d.declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows,
       CASE WHEN d.declared_rows IS NULL THEN 'undeclared' WHEN coalesce(l.n, 0) = d.declared_rows THEN 'ok'
            WHEN coalesce(l.n, 0) < d.declared_rows THEN 'short' ELSE 'long' END AS status,
       d.rk > 1 AS superseded
FROM d LEFT JOIN landed l USING (delivery_id)"""

SENTINEL_VALUE_COUNTS_SQL = """WITH t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE Heading = 511) AS c0, count(*) FILTER (WHERE SOG = 102.3) AS c1,
  count(*) FILTER (WHERE SOG < 0) AS c2, count(*) FILTER (WHERE COG = 360) AS c3,
  count(*) FILTER (WHERE LAT = 91) AS c4, count(*) FILTER (WHERE LON = 181) AS c5 FROM ais_reports)
SELECT field, code, rows, CASE WHEN total > 0 THEN rows / total END AS share FROM (
  SELECT 'Heading' AS field, '511' AS code, c0 AS rows, total FROM t UNION ALL
  SELECT 'SOG', '102.3', c1, total FROM t UNION ALL
  SELECT 'SOG', 'negative', c2, total FROM t UNION ALL
  SELECT 'COG', '360', c3, total FROM t UNION ALL
  SELECT 'LAT', '91', c4, total FROM t UNION ALL
  SELECT 'LON', '181', c5, total FROM t)"""

SHIPS_CHANGING_IDENTITY_SQL = f"""WITH {CURRENT_REPORTS}
SELECT MMSI, count(DISTINCT VesselName) AS names, count(DISTINCT VesselType) AS types,
       min(BaseDateTime) AS first_time, max(BaseDateTime) AS last_time
FROM cur GROUP BY MMSI HAVING count(DISTINCT VesselName) >= 2 OR count(DISTINCT VesselType) >= 2"""

VOYAGE_GAP_PROFILE_SQL = f"""WITH {CURRENT_REPORTS},
seconds AS (
  SELECT MMSI, CAST(floor(epoch(BaseDateTime)) AS BIGINT) AS sec, min(VesselType) AS VesselType
  FROM cur WHERE MMSI IS NOT NULL AND BaseDateTime IS NOT NULL GROUP BY 1, 2),
gaps AS (
  SELECT VesselType, lead(sec) OVER (PARTITION BY MMSI, sec // 86400 ORDER BY sec) - sec AS gap FROM seconds),
ranked AS (
  SELECT VesselType, gap, row_number() OVER (PARTITION BY VesselType ORDER BY gap) AS place,
         count(*) OVER (PARTITION BY VesselType) AS total
  FROM gaps WHERE gap IS NOT NULL)
SELECT r.VesselType, t.type_name, count(*) AS silences,
       min(CASE WHEN 100 * place >= 50 * total THEN gap END) AS p50,
       min(CASE WHEN 100 * place >= 90 * total THEN gap END) AS p90,
       min(CASE WHEN 100 * place >= 99 * total THEN gap END) AS p99,
       max(gap) AS longest, count(CASE WHEN gap >= 2600 THEN 1 END) AS over_window
FROM ranked r LEFT JOIN vessel_types t ON t.type_code = r.VesselType GROUP BY 1, 2"""
