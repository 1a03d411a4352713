"""Where ships were at each minute, between which areas they went, and what they called themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators.segmentation import DEFAULT
from wakeline.plans.traffic import DEFAULT_SHIP_IDS, cleaned
from wakeline.plans.voyages import leg_measures, stops
from wakeline.sources.tables import current_reports

MINUTE = 60_000_000
# A ship's history is worked on in spans of six hours, so no task holds all of a busy one.
SPAN = 6 * 60 * MINUTE


def _on_earth(lat: str, lon: str) -> Column:
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def positions_by_minute(reports: DataFrame, longest_sec: int = DEFAULT.window) -> DataFrame:
    """Each ship's position at every full UTC minute between reports at most ``longest_sec`` apart.

    Positions lie on a straight line in degrees, the short way round and eastward where
    both ways are equal. Of several reports at one instant the least position counts;
    reports without a valid position don't.
    """
    silence = longest_sec * 1_000_000
    fixes = reports.where(_on_earth("LAT", "LON")).groupBy("MMSI", F.unix_micros("BaseDateTime").alias("us")).agg(
        F.min(F.struct("LAT", "LON")).alias("at")
    )
    # A leg ends, and the one after it begins, within two silences of its start. Fixes that
    # early in a span are therefore shown to the span before as well.
    home = F.floor(F.col("us") / SPAN)
    both = F.when(F.pmod("us", F.lit(SPAN)) <= 2 * silence, F.array(home, home - 1)).otherwise(F.array(home))
    w = Window.partitionBy("MMSI", "span").orderBy("us")
    legs = (
        fixes.withColumn("span", F.explode(both))
        .withColumns({"us2": F.lead("us").over(w), "us3": F.lead("us", 2).over(w), "to": F.lead("at").over(w)})
        .where((F.col("span") == home) & (F.col("us2") - F.col("us") <= silence))
    )
    # The minute of a fix between two legs belongs to the later leg.
    goes_on = F.coalesce(F.col("us3") - F.col("us2") <= silence, F.lit(False))
    first = F.ceil(F.col("us") / MINUTE)
    last = F.floor((F.col("us2") - goes_on.cast("int")) / MINUTE)
    minutes = F.when(first <= last, F.sequence(first, last))
    part = (F.col("minute") * MINUTE - F.col("us")) / (F.col("us2") - F.col("us"))
    east = F.pmod(F.col("to.LON") - F.col("at.LON"), F.lit(360.0))
    lon = F.col("at.LON") + part * F.when(east > 180, east - 360).otherwise(east)
    return legs.withColumn("minute", F.explode(minutes)).select(
        "MMSI",
        F.timestamp_seconds(F.col("minute") * 60).alias("minute"),
        (F.col("at.LAT") + part * (F.col("to.LAT") - F.col("at.LAT"))).alias("LAT"),
        F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon).alias("LON"),
    )


def minute_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ship at every full minute between its reports, so that maps don't depend on how often it reports."""
    return positions_by_minute(current_reports(spark, data_dir))


def trips_between_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of ships from one stopping area to another: a traffic matrix over one-degree squares.

    A ship has few stops a day, as each lasts long, so one task can order all of a ship's.
    """
    found = stops(leg_measures(spark, data_dir).where(~F.col("MMSI").isin(DEFAULT_SHIP_IDS)))
    found = found.where(_on_earth("start_LAT", "start_LON"))
    w = Window.partitionBy("MMSI").orderBy("start_time")
    square = {"to_lat": F.floor("start_LAT").cast("int"), "to_lon": F.floor("start_LON").cast("int")}
    calls = found.withColumns(square).withColumns({
        "from_lat": F.lag("to_lat").over(w), "from_lon": F.lag("to_lon").over(w), "left": F.lag("end_time").over(w),
    })
    trips = calls.where("from_lat <> to_lat or from_lon <> to_lon")
    return trips.groupBy("from_lat", "from_lon", "to_lat", "to_lon").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("MMSI").alias("ships"),
        F.min(F.unix_seconds("start_time") - F.unix_seconds("left")).alias("shortest_sec"),
    )


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Unbroken runs of one name and type, from rows with the time ``valid_from`` and a number of ``reports``."""
    w = Window.partitionBy(*keys).orderBy("valid_from", "VesselName", "VesselType")
    identity = F.struct("VesselName", "VesselType")
    changes = F.coalesce(F.lag(identity).over(w) != identity, F.lit(False)).cast("int")
    numbered = rows.withColumn("change", changes).withColumn("run", F.sum("change").over(w))
    return numbered.groupBy(*keys, "run", "VesselName", "VesselType").agg(
        F.min("valid_from").alias("valid_from"), F.sum("reports").alias("reports")
    ).drop("run")


def identity_history(reports: DataFrame) -> DataFrame:
    """Each ship's names and types in turn, from clean reports; rows that lack one of them are left out.

    Runs are found within spans of hours first, so only these few are ordered over the whole time.
    """
    rows = reports.where("VesselName is not null and VesselType is not null").select(
        "MMSI", "VesselName", "VesselType", F.col("BaseDateTime").alias("valid_from"), F.lit(1).cast("long").alias("reports"),
        F.floor(F.unix_micros("BaseDateTime") / SPAN).alias("span"),
    )
    runs = _runs(_runs(rows, ["MMSI", "span"]), ["MMSI"])
    w = Window.partitionBy("MMSI").orderBy("valid_from", "VesselName", "VesselType")
    return runs.select(
        "MMSI", "VesselName", "VesselType", "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "reports"
    )


def ship_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name and type each ship had from when to when, to join reports with the identity of their time."""
    reports = current_reports(spark, data_dir)
    return identity_history(cleaned(reports.where(~F.col("MMSI").isin(DEFAULT_SHIP_IDS))))
