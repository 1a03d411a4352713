"""Traffic profiles: distinct counts, equal-width histograms and a density raster.

Bounds (min and max of a column) are one aggregate row brought to the driver;
binning then runs as a projection and a partial-then-final aggregate, so only
one row per occupied bin crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """One row: distinct non-NULL values, and that count plus one when a NULL occurs."""
    return df.agg(
        F.count_distinct(column).alias("names"),
        F.max(F.col(column).isNull().cast("int")).alias("_has_null"),
    ).select(
        F.coalesce(F.col("names"), F.lit(0)).cast("long").alias("names"),
        (F.coalesce(F.col("names"), F.lit(0)) + F.coalesce(F.col("_has_null"), F.lit(0))).cast("long").alias("names_with_null"),
    )


def bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each column, as plain numbers (one aggregate row)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """least(floor((x - lo) / width), bins - 1) with width = (hi - lo) / bins; 0 when lo = hi."""
    if lo == hi:
        return F.lit(0)
    width = (hi - lo) / bins
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")


def lower_edge(b: Column, lo: float, hi: float, bins: int) -> Column:
    width = (hi - lo) / bins if hi != lo else 0.0
    return F.lit(lo) + b.cast("double") * F.lit(width)


def histogram(values: DataFrame, column: str, bins: int, keep_empty: bool = False) -> DataFrame:
    """Equal-width histogram of a numeric column (NULLs left out).

    Returns ``bin int, lower double, count bigint``. With ``keep_empty`` every
    bin from 0 to ``bins - 1`` appears, with 0 for empty ones; a constant
    column gives the single bin 0 and no values give no rows.
    """
    spark = values.sparkSession
    vals = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, hi = bounds(vals, ["x"])["x"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, count bigint")
    counted = vals.groupBy(bin_index(F.col("x"), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    if keep_empty and lo != hi:
        # All bins: a range of at most ``bins`` rows.
        grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        counted = grid.join(F.broadcast(counted), "bin", "left").na.fill(0, ["count"])
    return counted.select("bin", lower_edge(F.col("bin"), lo, hi, bins).alias("lower"), F.col("count").cast("long"))


def density_raster(reports: DataFrame, bins: int = 150) -> DataFrame:
    """Reports per occupied cell of a bins x bins grid spanning the positions.

    Rows need both LAT and LON; each axis is binned on its own bounds and a
    cell is named by its lower edges (``lon_raster``, ``lat_raster``).
    """
    pos = reports.select("LAT", "LON").where(F.col("LAT").isNotNull() & F.col("LON").isNotNull())
    b = bounds(pos, ["LAT", "LON"])
    (lat_lo, lat_hi), (lon_lo, lon_hi) = b["LAT"], b["LON"]
    if lat_lo is None:
        return reports.sparkSession.createDataFrame([], "lon_raster double, lat_raster double, num_reports bigint")
    cells = pos.select(
        bin_index(F.col("LON"), lon_lo, lon_hi, bins).alias("_bx"),
        bin_index(F.col("LAT"), lat_lo, lat_hi, bins).alias("_by"),
    ).groupBy("_bx", "_by").agg(F.count(F.lit(1)).alias("num_reports"))
    return cells.select(
        lower_edge(F.col("_bx"), lon_lo, lon_hi, bins).alias("lon_raster"),
        lower_edge(F.col("_by"), lat_lo, lat_hi, bins).alias("lat_raster"),
        F.col("num_reports").cast("long"),
    )


def raster_bbox(raster: DataFrame) -> DataFrame:
    """Bounds of the occupied cells' lower edges."""
    return raster.agg(
        F.min("lon_raster").alias("minLon"), F.min("lat_raster").alias("minLat"),
        F.max("lon_raster").alias("maxLon"), F.max("lat_raster").alias("maxLat"),
    )


def busiest_cells(raster: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cells with the most reports (a top-k, planned as TakeOrderedAndProject)."""
    return (
        raster.orderBy(F.desc("num_reports"), "lon_raster", "lat_raster")
        .limit(n)
        .select("lon_raster", "lat_raster", F.col("num_reports").alias("num_reports_estimate"))
    )


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)
