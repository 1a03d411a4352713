"""Ships that came close to each other, found by cells of space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import leg_distance
from wakeline.sources.tables import utc_day

# A little more than a nautical mile of latitude, so that rounding loses no meeting.
REACH_DEGREES = 0.017
# Cells are larger than what a meeting can span, so that few reports are near an edge.
BAND_DEGREES = 2 * REACH_DEGREES
STEPS = 4


def _lon_cells(band: Column, miles: float) -> Column:
    """Cells around a band of latitude, each twice as wide as a meeting in it or the next band can be."""
    farthest = F.least(F.greatest(F.abs(band - 1), F.abs(band + 2)) * BAND_DEGREES * miles, F.lit(90.0))
    cells = F.floor(F.cos(F.radians(farthest)) * 360 / (2 * REACH_DEGREES * miles))
    return F.when(cells >= 3, cells).otherwise(1)


def encounters(reports: DataFrame, miles: float = 1.0, seconds: int = 60) -> DataFrame:
    """Pairs of ships with reports at most ``seconds`` and ``miles`` apart, by day of the smaller id's report.

    Each report of the smaller id lies in one cell of latitude, longitude and time; those
    of the greater id are also put into the cells next to theirs, so each pair of reports
    meets once, also across midnight, the 180 degree meridian and cell edges. Repeated
    reports are dropped first. Crowded cells are left to Spark's splitting of skewed
    joins, which takes part of a key's rows at a time.
    """
    valid = F.col("LAT").between(-90, 90) & F.col("LON").between(-180, 180)
    points = reports.where(valid).select("MMSI", F.unix_micros("BaseDateTime").alias("us"), "LAT", "LON").distinct()
    band = lambda lat: F.floor(lat / (BAND_DEGREES * miles))
    step = lambda us: F.floor(us / (STEPS * seconds * 1_000_000))
    cells = _lon_cells(F.col("band"), miles)
    around = (F.col("LON") + 180) / 360 * F.col("cells")
    cell = lambda place: F.pmod(F.floor(place), F.col("cells"))

    a = points.withColumns({"band": band(F.col("LAT")), "step": step(F.col("us"))}).withColumn("cells", cells).withColumn("cell", cell(around))
    reach, span = REACH_DEGREES * miles, seconds * 1_000_000
    b = points.withColumn("band", F.explode(F.sequence(band(F.col("LAT") - reach), band(F.col("LAT") + reach)))).withColumn("cells", cells)
    b = b.withColumn("cell", F.explode(F.array_distinct(F.array(cell(around - 0.5), cell(around + 0.5)))))
    b = b.withColumn("step", F.explode(F.sequence(step(F.col("us") - span), step(F.col("us") + span))))
    b = b.select("band", "step", "cell", F.col("MMSI").alias("MMSI_b"), F.col("us").alias("us_b"), F.col("LAT").alias("LAT_b"), F.col("LON").alias("LON_b"))

    dist = leg_distance(F.col("LAT"), F.col("LON"), F.col("LAT_b"), F.col("LON_b"), wrap_longitude=True)
    met = (
        a.join(b, ["band", "step", "cell"])
        .where((F.col("MMSI") < F.col("MMSI_b")) & (F.abs(F.col("us") - F.col("us_b")) <= seconds * 1_000_000))
        .withColumn("dist", dist)
        .where(F.col("dist") <= miles)
        .withColumn("time", F.timestamp_micros("us"))
    )
    return met.groupBy(F.col("MMSI").alias("MMSI_a"), "MMSI_b", utc_day(F.col("time")).alias("day")).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.min("dist").alias("min_dist")
    )
