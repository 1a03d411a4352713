"""Reference SQL (DuckDB dialect) for the day scans, training sets and splits."""

from __future__ import annotations

from wakeline.plans.profiles_sql import CONSOLIDATED_REPORTS
from wakeline.plans.voyages_sql import CLEAN_VOYAGE_FEATURES_SQL, CURRENT_REPORTS

VOYAGE_MONTH = f"""month AS (
  SELECT voyage_id, VesselName, MMSI, VesselType, CAST(VesselType AS VARCHAR) AS label,
         LAT, LON, SOG, Heading, acceleration, bearing_rate
  FROM ({CLEAN_VOYAGE_FEATURES_SQL}) WHERE VesselType IN (30, 35, 37, 51)
)"""

CONSOLIDATE_VOYAGE_MONTH_SQL = f"WITH {VOYAGE_MONTH} SELECT * FROM month"


def _hash(key: str, seed: int = 123) -> str:
    return f"CAST('0x' || substr(md5('{seed}#' || {key}), 1, 8) AS BIGINT)"


_VOYAGE_KEY = "voyage_id || '#' || VesselName || '#' || CAST(VesselType AS VARCHAR)"

SPLIT_TRAIN_TEST_SQL = f"""WITH {VOYAGE_MONTH}
SELECT voyage_id, VesselName, MMSI, VesselType, {_hash(_VOYAGE_KEY)} AS h,
       {_hash(_VOYAGE_KEY)} / 4294967296.0 < 0.3 AS is_test
FROM month"""

SPLIT_BY_SHIP_SQL = f"""WITH {CURRENT_REPORTS}
SELECT MMSI, count(*) AS reports, {_hash("CAST(MMSI AS VARCHAR)")} AS h,
       {_hash("CAST(MMSI AS VARCHAR)")} / 4294967296.0 < 0.3 AS is_test
FROM cur GROUP BY MMSI"""

INDEX_LABELS_SQL = f"""WITH {CONSOLIDATED_REPORTS}
SELECT label, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index
FROM training GROUP BY label"""

SCAN_DAYS_SQL = f"""WITH {CURRENT_REPORTS}
SELECT MMSI, BaseDateTime, LAT, LON, SOG, COG, Heading, VesselName, IMO, CallSign, VesselType, Status, Length,
       Width, Draft, Cargo, TransceiverClass, delivery_id, file_day
FROM cur WHERE file_day BETWEEN DATE '2019-01-01' AND DATE '2019-01-05'"""
