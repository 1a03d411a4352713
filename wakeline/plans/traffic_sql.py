"""Reference SQL (DuckDB dialect) for the jobs in :mod:`wakeline.plans.traffic`."""

from wakeline.plans.voyages_sql import CURRENT_REPORTS

# Holds every pair of reports against each other; for small tables.
CLOSE_ENCOUNTERS_SQL = f"""
WITH {CURRENT_REPORTS},
p AS (SELECT DISTINCT MMSI, epoch_us(BaseDateTime) AS us, BaseDateTime, LAT, LON FROM cur
      WHERE LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180),
pairs AS (
  SELECT a.MMSI AS MMSI_a, b.MMSI AS MMSI_b, a.us, a.BaseDateTime,
         60.0 * abs(a.LAT - b.LAT) AS north,
         60.0 * least(abs(b.LON - a.LON), 360.0 - abs(b.LON - a.LON)) * cos(pi() * (a.LAT + b.LAT) / 360.0) AS east
  FROM p a JOIN p b ON a.MMSI < b.MMSI AND b.us BETWEEN a.us - 60000000 AND a.us + 60000000
)
SELECT MMSI_a, MMSI_b, DATE '1970-01-01' + CAST(floor(us / 86400000000) AS INTEGER) AS day,
       min(BaseDateTime) AS first_time, max(BaseDateTime) AS last_time, min(sqrt(north * north + east * east)) AS min_dist
FROM pairs WHERE sqrt(north * north + east * east) <= 1 GROUP BY ALL"""

CLEAN_REPORTS_SQL = f"""
WITH {CURRENT_REPORTS}
SELECT DISTINCT MMSI, BaseDateTime,
       CASE WHEN LAT BETWEEN -90 AND 90 THEN LAT END AS LAT,
       CASE WHEN LON BETWEEN -180 AND 180 THEN LON END AS LON,
       CASE WHEN SOG >= 0 AND SOG < 102.3 THEN SOG END AS SOG,
       CASE WHEN COG >= 0 AND COG < 360 THEN COG END AS COG,
       CASE WHEN Heading >= 0 AND Heading < 360 THEN Heading END AS Heading,
       nullif(upper(trim(VesselName, ' @')), '') AS VesselName,
       IMO, CallSign, VesselType, Status, Length, Width, Draft, Cargo, TransceiverClass
FROM cur WHERE MMSI NOT IN (0, 1193046, 111111111, 999999999)"""
