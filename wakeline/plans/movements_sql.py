"""Reference SQL (DuckDB dialect) for the jobs in :mod:`wakeline.plans.movements`."""

from wakeline.plans.traffic_sql import CLEAN_REPORTS_SQL
from wakeline.plans.voyages_sql import CURRENT_REPORTS, segmented_ctes

MINUTE_POSITIONS_SQL = f"""
WITH {CURRENT_REPORTS},
fixes AS (
  SELECT MMSI, epoch_us(BaseDateTime) AS us, LAT, LON FROM cur
  WHERE LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY MMSI, us ORDER BY LAT, LON) = 1),
legs AS (
  SELECT *, lead(us) OVER w AS us2, lead(LAT) OVER w AS LAT2, lead(LON) OVER w AS LON2
  FROM fixes WINDOW w AS (PARTITION BY MMSI ORDER BY us)),
turned AS (
  SELECT *, CASE WHEN LON2 - LON > 180 THEN LON2 - LON - 360 WHEN LON2 - LON <= -180 THEN LON2 - LON + 360
                 ELSE LON2 - LON END AS east
  FROM legs WHERE us2 - us <= 2600000000),
placed AS (
  SELECT MMSI, m, LAT + (m * 60000000 - us) / (us2 - us) * (LAT2 - LAT) AS LAT,
         LON + (m * 60000000 - us) / (us2 - us) * east AS LON
  FROM (SELECT *, unnest(range(CAST(ceil(us / 60000000) AS BIGINT), CAST(floor(us2 / 60000000) AS BIGINT) + 1)) AS m FROM turned)
  QUALIFY row_number() OVER (PARTITION BY MMSI, m ORDER BY us DESC) = 1)
SELECT MMSI, make_timestamp(m * 60000000) AS minute, LAT,
       CASE WHEN LON > 180 THEN LON - 360 WHEN LON < -180 THEN LON + 360 ELSE LON END AS LON
FROM placed"""

TRIPS_BETWEEN_AREAS_SQL = segmented_ctes() + """,
lying AS (
  SELECT *, row_number() OVER (PARTITION BY MMSI, day ORDER BY BaseDateTime)
          - row_number() OVER (PARTITION BY MMSI, day, coalesce(speed_knots <= 1, FALSE) ORDER BY BaseDateTime) AS run
  FROM legs WHERE delta_sec > 0),
berths AS (
  SELECT MMSI, min(BaseDateTime) AS start_time, max(next_time) AS end_time,
         arg_min(LAT, BaseDateTime) AS LAT, arg_min(LON, BaseDateTime) AS LON
  FROM lying WHERE speed_knots <= 1 GROUP BY MMSI, day, run HAVING sum(delta_sec) >= 2600),
calls AS (
  SELECT MMSI, CAST(floor(LAT) AS INTEGER) AS to_lat, CAST(floor(LON) AS INTEGER) AS to_lon, start_time,
         lag(to_lat) OVER w AS from_lat, lag(to_lon) OVER w AS from_lon, lag(end_time) OVER w AS left_at
  FROM berths
  WHERE LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180 AND MMSI NOT IN (0, 1193046, 111111111, 999999999)
  WINDOW w AS (PARTITION BY MMSI ORDER BY start_time))
SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS trips, count(DISTINCT MMSI) AS ships,
       CAST(min(floor(epoch_us(start_time) / 1000000) - floor(epoch_us(left_at) / 1000000)) AS BIGINT) AS shortest_sec
FROM calls WHERE from_lat <> to_lat OR from_lon <> to_lon GROUP BY ALL"""

SHIP_IDENTITY_HISTORY_SQL = f"""
WITH clean AS ({CLEAN_REPORTS_SQL}),
told AS (
  SELECT MMSI, VesselName, VesselType, BaseDateTime, count(*) AS reports
  FROM clean WHERE VesselName IS NOT NULL AND VesselType IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT *,
         row_number() OVER (PARTITION BY MMSI ORDER BY BaseDateTime, VesselName, VesselType)
         - row_number() OVER (PARTITION BY MMSI, VesselName, VesselType ORDER BY BaseDateTime) AS run
  FROM told),
spans AS (
  SELECT MMSI, VesselName, VesselType, min(BaseDateTime) AS valid_from, CAST(sum(reports) AS BIGINT) AS reports
  FROM runs GROUP BY MMSI, VesselName, VesselType, run)
SELECT MMSI, VesselName, VesselType, valid_from,
       lead(valid_from) OVER (PARTITION BY MMSI ORDER BY valid_from, VesselName, VesselType) AS valid_to, reports
FROM spans"""
