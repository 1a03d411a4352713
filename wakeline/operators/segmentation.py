"""Voyage segmentation: cut each ship's track at long stops.

A *track* is one ship's reports in time order, by default one ship on one UTC
day (daily files are segmented one at a time), or the ship's whole history
with ``scope="track"``. A *leg* runs from a report to the next report of the
track and is stored on the earlier row.

A leg is *stopped* when its computed speed is at most ``stopped_speed`` knots.
For each row, the stopped seconds of legs starting in ``(t - window, t]`` are
summed; a stopped row whose sum reaches ``window`` closes its voyage and the
next row opens a new one. Voyages with fewer than ``min_points`` rows are
dropped, survivors get the id ``<MMSI>#<epoch ms of first row>``, and the
acceleration and turn rate of each row look at the next surviving row.

Every window here is partitioned by the track key (or a refinement of it), so
the whole chain plans as one hash exchange on the track key plus sorts, with
all arithmetic in whole-stage generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.arith import div
from wakeline.functions.geo import leg_distance
from wakeline.sources.tables import utc_day

# Order of rows inside a track: time, then position and motion, then the
# remaining columns so that rows tied on all of these are interchangeable.
ORDER_COLUMNS = ["_us", "LAT", "LON", "SOG", "Heading"]
TIE_COLUMNS = [
    "COG", "VesselName", "IMO", "CallSign", "VesselType", "Status",
    "Length", "Width", "Draft", "Cargo", "TransceiverClass", "delivery_id",
]


@dataclass(frozen=True)
class SegmentationParams:
    """Parameters of voyage segmentation.

    scope: "day" cuts tracks at each UTC midnight, "track" keeps a ship's whole history.
    stopped_speed: a leg at or below this speed (knots) is stopped.
    window: width of the rolling window and the stopped-time threshold, in seconds.
    min_points: voyages with fewer rows are pruned.
    rates: "track" takes the next surviving row of the track for rates,
        "voyage" only the next row of the same voyage.
    wrap_longitude: measure legs across the 180 degree meridian the short way.
    tasks: number of tasks that the tracks are dealt out to; None leaves it to Spark.
    """

    scope: str = "day"
    stopped_speed: float = 1.0
    window: int = 2600
    min_points: int = 3
    rates: str = "track"
    wrap_longitude: bool = False
    tasks: int | None = None

    def track_keys(self) -> list[str]:
        if self.scope == "day":
            return ["MMSI", "day"]
        if self.scope == "track":
            return ["MMSI"]
        raise ValueError(f"unknown scope {self.scope!r}")


DEFAULT = SegmentationParams()


def dealt_out(df: DataFrame, params: SegmentationParams, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, by ``params.tasks`` if that is set."""
    return df.repartition(params.tasks, *keys) if params.tasks else df.repartition(*keys)


def _order(df: DataFrame) -> list[Column]:
    """Track order. Once the position ``_pos`` exists it breaks the last ties,
    so repeated identical rows keep the same order in every later window."""
    there = df.columns  # asked for once, as the session answers it anew each time
    cols = ORDER_COLUMNS + [c for c in TIE_COLUMNS if c in there]
    if "_pos" in there:
        cols.append("_pos")
    return [F.col(c).asc_nulls_first() for c in cols]


def prepare_reports(reports: DataFrame) -> DataFrame:
    """Drop rows without ship or time, add the UTC day and the time in microseconds."""
    return (
        reports.where(F.col("MMSI").isNotNull() & F.col("BaseDateTime").isNotNull())
        .withColumn("day", utc_day(F.col("BaseDateTime")))
        .withColumn("_us", F.unix_micros("BaseDateTime"))
    )


def add_legs(df: DataFrame, params: SegmentationParams = DEFAULT) -> DataFrame:
    """Next time and position of the track, ``delta_sec``, ``dist`` and ``speed_knots``."""
    df = dealt_out(df, params, *params.track_keys()) if params.tasks else df
    w = Window.partitionBy(*params.track_keys()).orderBy(*_order(df))
    following = {"next_time": "BaseDateTime", "next_LAT": "LAT", "next_LON": "LON"}
    # Columns are added together where they can be: each step costs planning time.
    return (
        df.withColumns({"_pos": F.row_number().over(w)} | {new: F.lead(c).over(w) for new, c in following.items()})
        .withColumns({
            "delta_sec": F.unix_seconds("next_time") - F.unix_seconds("BaseDateTime"),
            "dist": leg_distance(F.col("LAT"), F.col("LON"), F.col("next_LAT"), F.col("next_LON"), params.wrap_longitude),
        })
        .withColumn("speed_knots", div(F.col("dist"), F.col("delta_sec")) * F.lit(3600.0))
    )


def rolling_stopped(keys: list[str], window: int) -> Column:
    """Stopped seconds of the last ``window`` seconds, ``(t - window, t]``, rows at the same instant included.

    The difference of two running sums: each row enters both once, however many
    rows a window holds. NULL if the window has no stopped seconds at all.
    """
    order = Window.partitionBy(*keys).orderBy("_us")
    until = order.rangeBetween(Window.unboundedPreceding, 0)
    before = order.rangeBetween(Window.unboundedPreceding, -window * 1_000_000)
    total = F.sum("stopped_secs").over(until) - F.coalesce(F.sum("stopped_secs").over(before), F.lit(0))
    return F.when(F.count("stopped_secs").over(until) > F.count("stopped_secs").over(before), total)


def add_voyage_sequence(df: DataFrame, params: SegmentationParams = DEFAULT) -> DataFrame:
    """Stop flags, rolling stopped time, boundary flags and the voyage counter."""
    keys = params.track_keys()
    w = Window.partitionBy(*keys).orderBy(*_order(df.drop("_pos")))
    stopped = F.when(F.col("speed_knots") <= params.stopped_speed, 1).otherwise(0)
    closes = ((F.col("is_stopped") == 1) & (F.col("rolling") >= params.window)).cast("int")
    until = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumns({"is_stopped": stopped, "stopped_secs": stopped.cast("long") * F.col("delta_sec")})
        .withColumn("rolling", rolling_stopped(keys, params.window))
        .withColumn("increment_voyage", F.coalesce(F.lag(closes, 1).over(w), F.lit(0)))
        .withColumn("voyage_seq", F.sum("increment_voyage").over(until).cast("long"))
    )


def segment(reports: DataFrame, params: SegmentationParams = DEFAULT) -> DataFrame:
    """Reports to segmented rows before pruning, keeping the working columns."""
    return add_voyage_sequence(add_legs(prepare_reports(reports), params), params)


def prune_and_identify(segmented: DataFrame, params: SegmentationParams = DEFAULT) -> DataFrame:
    """Drop short voyages and name the survivors ``<MMSI>#<epoch ms of first row>``.

    Both steps are windows over (track, voyage_seq), a refinement of the track
    partitioning, so they need a sort but no second exchange.
    """
    wv = Window.partitionBy(*params.track_keys(), "voyage_seq")
    first_ms = F.min(F.unix_millis("BaseDateTime")).over(wv).cast("string")
    return (
        segmented.withColumns({
            "_points": F.count(F.lit(1)).over(wv),
            "voyage_id": F.concat(F.col("MMSI").cast("string"), F.lit("#"), first_ms),
        })
        .where(F.col("_points") >= params.min_points)
        .drop("_points")
    )


def add_rates(kept: DataFrame, params: SegmentationParams = DEFAULT) -> DataFrame:
    """Fill missing speed and heading with 0, then acceleration and turn rate.

    The next value comes from the next surviving row of the track (or of the
    voyage with ``rates="voyage"``); the divisor stays the original leg time.
    """
    keys = params.track_keys() + (["voyage_seq"] if params.rates == "voyage" else [])
    w = Window.partitionBy(*keys).orderBy(*_order(kept))
    # Leads are taken in the original track order, then the gaps are filled.
    sog, heading = F.coalesce("SOG", F.lit(0.0)), F.coalesce("Heading", F.lit(0.0))
    return (
        kept.withColumns({"_next_sog": F.lead(sog).over(w), "_next_heading": F.lead(heading).over(w)})
        .withColumns({
            "SOG": sog,
            "Heading": heading,
            "acceleration": div(F.col("_next_sog") - sog, F.col("delta_sec")),
            "bearing_rate": div(F.col("_next_heading") - heading, F.col("delta_sec")),
        })
        .drop("_next_sog", "_next_heading")
    )


def voyage_points(reports: DataFrame, params: SegmentationParams = DEFAULT, keep_working: bool = False) -> DataFrame:
    """Reports to voyage points: segment, prune, identify, fill, rates.

    All input columns pass through. Working columns (next position, stop
    flags, rolling time, counter) are dropped unless ``keep_working``.
    """
    out = add_rates(prune_and_identify(segment(reports, params), params), params)
    if not keep_working:
        out = out.drop(
            "_us", "_pos", "next_time", "next_LAT", "next_LON", "is_stopped", "stopped_secs",
            "rolling", "increment_voyage", "voyage_seq",
        )
    return out


VOYAGE_POINT_COLUMNS = [
    "MMSI", "BaseDateTime", "day", "LAT", "LON", "SOG", "Heading", "VesselName", "VesselType",
    "delta_sec", "dist", "speed_knots", "voyage_id", "acceleration", "bearing_rate",
]


def drop_repeated_positions(reports: DataFrame, params: SegmentationParams = DEFAULT) -> DataFrame:
    """Keep only the last report of each run of equal positions in a track.

    A row is dropped when the next row of its track has exactly the same LAT
    and LON; NULL never equals anything, so such rows and each track's last
    row stay. Input columns are returned unchanged.
    """
    df = prepare_reports(reports)
    df = dealt_out(df, params, *params.track_keys()) if params.tasks else df
    w = Window.partitionBy(*params.track_keys()).orderBy(*_order(df))
    same = (F.lead("LAT").over(w) == F.col("LAT")) & (F.lead("LON").over(w) == F.col("LON"))
    return (
        df.withColumn("_repeats", F.coalesce(same, F.lit(False)))
        .where(~F.col("_repeats"))
        .select(*reports.columns)
    )
