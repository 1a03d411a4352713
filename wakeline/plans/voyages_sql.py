"""Reference SQL (DuckDB dialect) for the voyage jobs.

These state the same results as the Spark plans in :mod:`wakeline.plans.voyages`
in plain SQL over views named after the landed tables (``ais_reports``,
``file_deliveries``). The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

# Rows of each src_file's latest sending (greatest delivered_at, then delivery_id).
CURRENT_REPORTS = """
latest AS (
  SELECT delivery_id, src_file, file_day FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM file_deliveries) WHERE rn = 1
),
cur AS (
  SELECT r.*, l.src_file, l.file_day FROM ais_reports r JOIN latest l USING (delivery_id)
)"""

# Track order: time, position, motion, then every other column.
TRACK_ORDER = (
    "us, LAT NULLS FIRST, LON NULLS FIRST, SOG NULLS FIRST, Heading NULLS FIRST, COG NULLS FIRST, "
    "VesselName NULLS FIRST, IMO NULLS FIRST, CallSign NULLS FIRST, VesselType NULLS FIRST, "
    "Status NULLS FIRST, Length NULLS FIRST, Width NULLS FIRST, Draft NULLS FIRST, Cargo NULLS FIRST, "
    "TransceiverClass NULLS FIRST, delivery_id NULLS FIRST"
)


def _div(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / ({b}) "
        f"WHEN ({a}) > 0 THEN 'Infinity'::DOUBLE WHEN ({a}) < 0 THEN '-Infinity'::DOUBLE ELSE NULL END)"
    )


def _dist(wrap: bool) -> str:
    dlon = "abs(next_LON - LON)"
    if wrap:
        dlon = f"least({dlon}, 360.0 - {dlon})"
    north = "(60.0 * abs(LAT - next_LAT))"
    east = f"((60.0 * {dlon}) * cos((pi() * (LAT + next_LAT)) / 360.0))"
    return f"sqrt({north} * {north} + {east} * {east})"


def segmented_ctes(keys: str = "MMSI, day", wrap: bool = False) -> str:
    """CTE chain from current reports to segmented rows (before pruning)."""
    return f"""WITH {CURRENT_REPORTS},
base AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(BaseDateTime) / 86400000000) AS INTEGER) AS day,
         epoch_us(BaseDateTime) AS us
  FROM cur WHERE MMSI IS NOT NULL AND BaseDateTime IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {TRACK_ORDER}) AS rn FROM base
),
legs0 AS (
  SELECT *, lead(BaseDateTime) OVER w AS next_time, lead(LAT) OVER w AS next_LAT, lead(LON) OVER w AS next_LON
  FROM ranked WINDOW w AS (PARTITION BY {keys} ORDER BY rn)
),
legs1 AS (
  SELECT *, CAST(epoch_us(next_time) // 1000000 - epoch_us(BaseDateTime) // 1000000 AS BIGINT) AS delta_sec,
         {_dist(wrap)} AS dist
  FROM legs0
),
legs AS (
  SELECT *, {_div("dist", "delta_sec")} * 3600.0 AS speed_knots FROM legs1
),
stops AS (
  SELECT *, CASE WHEN speed_knots <= 1.0 THEN 1 ELSE 0 END AS is_stopped,
         CAST(CASE WHEN speed_knots <= 1.0 THEN 1 ELSE 0 END AS BIGINT) * delta_sec AS stopped_secs
  FROM legs
),
roll AS (
  SELECT *, CAST(sum(stopped_secs) OVER (PARTITION BY {keys} ORDER BY us
                 RANGE BETWEEN 2599999999 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling
  FROM stops
),
incr AS (
  SELECT *, coalesce(lag(CASE WHEN is_stopped = 1 AND rolling >= 2600 THEN 1 ELSE 0 END) OVER w, 0) AS increment_voyage
  FROM roll WINDOW w AS (PARTITION BY {keys} ORDER BY rn)
),
segd AS (
  SELECT *, CAST(sum(increment_voyage) OVER (PARTITION BY {keys} ORDER BY rn
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS voyage_seq
  FROM incr
)"""


def voyage_point_ctes(keys: str = "MMSI, day", rate_keys: str | None = None) -> str:
    """Segmented rows, pruned to voyages of 3+ rows, identified, filled, with rates."""
    rate_keys = rate_keys or keys
    return segmented_ctes(keys) + f""",
counted AS (
  SELECT *, count(*) OVER (PARTITION BY {keys}, voyage_seq) AS n_points,
         min(epoch_ms(BaseDateTime)) OVER (PARTITION BY {keys}, voyage_seq) AS first_ms
  FROM segd
),
kept AS (
  SELECT *, CAST(MMSI AS VARCHAR) || '#' || CAST(first_ms AS VARCHAR) AS voyage_id FROM counted WHERE n_points >= 3
),
nexts AS (
  SELECT *, lead(coalesce(SOG, 0.0)) OVER w AS next_sog, lead(coalesce(Heading, 0.0)) OVER w AS next_heading
  FROM kept WINDOW w AS (PARTITION BY {rate_keys} ORDER BY rn)
),
points AS (
  SELECT * REPLACE (coalesce(SOG, 0.0) AS SOG, coalesce(Heading, 0.0) AS Heading),
         {_div("next_sog - coalesce(SOG, 0.0)", "delta_sec")} AS acceleration,
         {_div("next_heading - coalesce(Heading, 0.0)", "delta_sec")} AS bearing_rate
  FROM nexts
)"""


POINT_COLUMNS = (
    "MMSI, BaseDateTime, day, LAT, LON, SOG, Heading, VesselName, VesselType, delta_sec, dist, "
    "speed_knots, voyage_id, acceleration, bearing_rate"
)

VOYAGE_POINTS_SQL = voyage_point_ctes() + f"\nSELECT {POINT_COLUMNS} FROM points"

HOT_SHIP_SEGMENTATION_SQL = (
    voyage_point_ctes()
    .replace(CURRENT_REPORTS, "cur AS (SELECT * FROM skewed_reports)")
    .replace(TRACK_ORDER, "us, LAT NULLS FIRST, LON NULLS FIRST, SOG NULLS FIRST, Heading NULLS FIRST")
    + f"\nSELECT {POINT_COLUMNS.replace('VesselName, VesselType, ', '')} FROM points"
)

VOYAGE_POINTS_TRACK_SCOPE_SQL = voyage_point_ctes("MMSI") + f"\nSELECT {POINT_COLUMNS} FROM points"

VOYAGE_POINTS_WITHIN_VOYAGE_SQL = (
    voyage_point_ctes("MMSI, day", "MMSI, day, voyage_seq")
    + "\nSELECT MMSI, BaseDateTime, day, voyage_id, SOG, Heading, delta_sec, acceleration, bearing_rate FROM points"
)


def _nanmean(c: str) -> str:
    # A mean over +inf and -inf is NaN; the jobs report NULL instead.
    return f"CASE WHEN isnan(avg({c})) THEN NULL ELSE avg({c}) END AS {c}"


VOYAGE_FEATURES_SQL = voyage_point_ctes() + f"""
SELECT voyage_id, VesselName, MMSI, VesselType, day,
       {_nanmean("LAT")}, {_nanmean("LON")}, {_nanmean("SOG")}, {_nanmean("Heading")},
       {_nanmean("acceleration")}, {_nanmean("bearing_rate")}
FROM points
WHERE voyage_id IS NOT NULL AND VesselName IS NOT NULL AND MMSI IS NOT NULL AND VesselType IS NOT NULL
GROUP BY voyage_id, VesselName, MMSI, VesselType, day"""

CLEAN_VOYAGE_FEATURES_SQL = f"""
SELECT * FROM ({VOYAGE_FEATURES_SQL}) f
WHERE isfinite(LAT) AND isfinite(LON) AND isfinite(SOG) AND isfinite(Heading)
  AND isfinite(acceleration) AND isfinite(bearing_rate) AND day IS NOT NULL"""

LEG_MEASURES_SQL = segmented_ctes() + """
SELECT MMSI, BaseDateTime, day, LAT, LON, next_time, next_LAT, next_LON, delta_sec, dist, speed_knots FROM legs"""

LONG_STOPS_SQL = segmented_ctes() + """,
runs AS (
  SELECT *, row_number() OVER (PARTITION BY MMSI, day ORDER BY BaseDateTime)
          - row_number() OVER (PARTITION BY MMSI, day, coalesce(speed_knots <= 1, FALSE) ORDER BY BaseDateTime) AS run
  FROM legs WHERE delta_sec > 0)
SELECT MMSI, day, min(BaseDateTime) AS start_time, max(next_time) AS end_time,
       CAST(sum(delta_sec) AS BIGINT) AS stopped_sec, avg(LAT) AS LAT, avg(LON) AS LON
FROM runs WHERE speed_knots <= 1 GROUP BY MMSI, day, run HAVING sum(delta_sec) >= 2600"""

LEG_DISTANCE_WRAPPED_SQL = segmented_ctes(wrap=True) + """
SELECT MMSI, BaseDateTime, day, delta_sec, dist, speed_knots FROM legs"""

SEGMENT_VOYAGES_SQL = segmented_ctes() + """
SELECT MMSI, BaseDateTime, day, delta_sec, speed_knots, is_stopped, stopped_secs, rolling,
       increment_voyage, voyage_seq FROM segd"""

SHORT_VOYAGES_SQL = segmented_ctes() + """
SELECT MMSI, day, voyage_seq, count(*) AS points, min(BaseDateTime) AS start_time, max(BaseDateTime) AS end_time
FROM segd GROUP BY MMSI, day, voyage_seq HAVING count(*) <= 2"""

VOYAGE_EXTENTS_SQL = voyage_point_ctes() + """
SELECT voyage_id, MMSI, day, count(*) AS points, min(BaseDateTime) AS start_time, max(BaseDateTime) AS end_time
FROM points GROUP BY voyage_id, MMSI, day"""

DISTINCT_VOYAGES_SQL = voyage_point_ctes() + """
SELECT day, count(DISTINCT voyage_id) AS voyages, count(DISTINCT MMSI) AS ships, count(*) AS points
FROM points GROUP BY day"""

ZERO_SECOND_LEGS_SQL = segmented_ctes() + """
SELECT day, count(*) FILTER (WHERE delta_sec = 0) AS zero_legs,
       count(DISTINCT CASE WHEN delta_sec = 0 THEN MMSI END) AS ships,
       count(*) FILTER (WHERE speed_knots = 'Infinity'::DOUBLE) AS infinite_speeds
FROM legs GROUP BY day"""

SEGMENTATION_AUDIT_SQL = voyage_point_ctes() + """,
before AS (SELECT day, count(*) AS reports, count(DISTINCT MMSI) AS ships FROM base GROUP BY day),
after AS (SELECT day, count(*) AS points, count(DISTINCT MMSI) AS kept_ships,
                 count(DISTINCT voyage_id) AS voyages FROM points GROUP BY day)
SELECT b.day, CAST(coalesce(a.points, 0) - b.reports AS BIGINT) AS point_change,
       CAST(coalesce(a.kept_ships, 0) - b.ships AS BIGINT) AS ship_change,
       CAST(coalesce(a.voyages, 0) AS BIGINT) AS voyages
FROM before b LEFT JOIN after a USING (day)"""

DROP_REPEATED_POSITIONS_SQL = segmented_ctes() + """
SELECT MMSI, BaseDateTime, LAT, LON, SOG, COG, Heading, VesselName, IMO, CallSign, VesselType, Status,
       Length, Width, Draft, Cargo, TransceiverClass, delivery_id
FROM ranked
WINDOW w AS (PARTITION BY MMSI, day ORDER BY rn)
QUALIFY NOT coalesce(lead(LAT) OVER w = LAT AND lead(LON) OVER w = LON, false)"""


def _pmod360(x: str) -> str:
    return f"((({x}) % 360.0) + 360.0) % 360.0"


# Headings as angles: 511 and NULL are unknown; turns wrap into (-180, 180].
CIRCULAR_VOYAGE_FEATURES_SQL = segmented_ctes() + f""",
counted AS (
  SELECT *, count(*) OVER (PARTITION BY MMSI, day, voyage_seq) AS n_points,
         min(epoch_ms(BaseDateTime)) OVER (PARTITION BY MMSI, day, voyage_seq) AS first_ms
  FROM segd
),
kept AS (
  SELECT *, CAST(MMSI AS VARCHAR) || '#' || CAST(first_ms AS VARCHAR) AS voyage_id,
         CASE WHEN Heading = 511 THEN NULL ELSE Heading END AS h
  FROM counted WHERE n_points >= 3
),
nexts AS (
  SELECT *, lead(h) OVER w AS next_h, lead(coalesce(SOG, 0.0)) OVER w AS next_sog
  FROM kept WINDOW w AS (PARTITION BY MMSI, day ORDER BY rn)
),
turns AS (
  SELECT *, {_pmod360("next_h - h + 180.0")} - 180.0 AS turn0 FROM nexts
),
pts AS (
  SELECT *, coalesce(SOG, 0.0) AS sog0,
         {_div("next_sog - coalesce(SOG, 0.0)", "delta_sec")} AS accel,
         {_div("CASE WHEN turn0 = -180.0 THEN 180.0 ELSE turn0 END", "delta_sec")} AS brate
  FROM turns
),
agg AS (
  SELECT voyage_id, VesselName, MMSI, VesselType,
         avg(LAT) AS LAT, avg(LON) AS LON, avg(sog0) AS SOG,
         avg(sin(radians(h))) AS s, avg(cos(radians(h))) AS c,
         avg(accel) AS acceleration, avg(brate) AS bearing_rate
  FROM pts
  WHERE voyage_id IS NOT NULL AND VesselName IS NOT NULL AND MMSI IS NOT NULL AND VesselType IS NOT NULL
  GROUP BY voyage_id, VesselName, MMSI, VesselType, day
)
SELECT voyage_id, VesselName, MMSI, VesselType,
       CASE WHEN isnan(LAT) THEN NULL ELSE LAT END AS LAT,
       CASE WHEN isnan(LON) THEN NULL ELSE LON END AS LON,
       CASE WHEN isnan(SOG) THEN NULL ELSE SOG END AS SOG,
       CASE WHEN s IS NOT NULL AND sqrt(s * s + c * c) >= 1e-9 THEN {_pmod360("degrees(atan2(s, c))")} END AS Heading,
       CASE WHEN isnan(acceleration) THEN NULL ELSE acceleration END AS acceleration,
       CASE WHEN isnan(bearing_rate) THEN NULL ELSE bearing_rate END AS bearing_rate
FROM agg"""

TRACK_LOAD_SQL = f"""WITH {CURRENT_REPORTS}
SELECT MMSI, DATE '1970-01-01' + CAST(floor(epoch_us(BaseDateTime) / 86400000000) AS INTEGER) AS day,
       count(*) AS reports, min(BaseDateTime) AS first_time, max(BaseDateTime) AS last_time,
       count(*) > 5000000 AS chunked
FROM cur GROUP BY 1, 2"""
