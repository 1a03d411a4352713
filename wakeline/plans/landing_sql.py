"""Reference SQL (DuckDB dialect) for landing, refresh and the streamed daily traffic."""

from __future__ import annotations

from wakeline.plans.voyages_sql import CURRENT_REPORTS, VOYAGE_POINTS_SQL

LAND_DELIVERIES_SQL = f"WITH {CURRENT_REPORTS} SELECT * FROM cur"

REFRESH_CHANGED_DAYS_SQL = f"""WITH new AS (
  SELECT delivery_id, file_day FROM file_deliveries WHERE delivered_at > TIMESTAMPTZ '2019-01-20 00:00:00+00'),
touched AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(r.BaseDateTime) / 86400000000) AS INTEGER) AS day
  FROM ais_reports r JOIN new USING (delivery_id)
  UNION SELECT file_day FROM new)
SELECT * FROM ({VOYAGE_POINTS_SQL}) p WHERE p.day IN (SELECT day FROM touched)"""

STREAM_DAILY_TRAFFIC_SQL = f"""WITH {CURRENT_REPORTS},
d AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(BaseDateTime) / 86400000000) AS INTEGER) AS day FROM cur)
SELECT day, count(*) AS reports, count(DISTINCT MMSI) AS ships,
       count(*) FILTER (WHERE file_day <> day) AS late_reports
FROM d GROUP BY day"""
