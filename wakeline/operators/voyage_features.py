"""Voyage features: one row of means per voyage, name, ship and type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.arith import div, is_finite, mean
from wakeline.operators.segmentation import DEFAULT, SegmentationParams, _order

FEATURE_KEYS = ["voyage_id", "VesselName", "MMSI", "VesselType"]
FEATURES = ["LAT", "LON", "SOG", "Heading", "acceleration", "bearing_rate"]
FEATURE_COLUMNS = FEATURE_KEYS + ["day"] + FEATURES

# Heading code meaning "not available".
HEADING_NOT_AVAILABLE = 511.0


def voyage_features(points: DataFrame) -> DataFrame:
    """Plain means of the six features per (voyage_id, VesselName, MMSI, VesselType).

    Rows with a NULL key are left out. ``day`` joins the grouping key: a
    voyage lies inside one day, and grouping on the track key keeps this
    aggregate on the partitioning of the segmentation windows, with no
    additional exchange.
    """
    keyed = points.where(F.col("voyage_id").isNotNull() & F.col("VesselName").isNotNull()
                         & F.col("MMSI").isNotNull() & F.col("VesselType").isNotNull())
    return keyed.groupBy("MMSI", "day", "voyage_id", "VesselName", "VesselType").agg(
        *[mean(c).alias(c) for c in FEATURES]
    ).select(*FEATURE_COLUMNS)


def clean_features(features: DataFrame) -> DataFrame:
    """Rows with no NULL column whose six features are all finite."""
    cond = F.lit(True)
    for c in features.columns:
        cond = cond & F.col(c).isNotNull()
    for c in FEATURES:
        cond = cond & is_finite(F.col(c))
    return features.where(cond)


def circular_voyage_features(kept: DataFrame, params: SegmentationParams = DEFAULT) -> DataFrame:
    """Voyage features with heading treated as an angle.

    ``kept`` is pruned and identified segmentation output before filling
    (see :func:`wakeline.operators.segmentation.prune_and_identify`). Heading
    NULL or 511 is unknown. The voyage heading is the direction of the mean
    unit vector of known headings, in [0, 360); the turn of a leg wraps into
    (-180, 180] before it is divided by the leg time.
    """
    return circular_means(circular_points(kept, params))


def known_heading(heading: Column | None = None) -> Column:
    """A heading (by default column ``Heading``), or NULL when it is missing or reads 'not available'."""
    heading = F.col("Heading") if heading is None else heading
    return F.when(heading != HEADING_NOT_AVAILABLE, heading)


def circular_points(kept: DataFrame, params: SegmentationParams = DEFAULT) -> DataFrame:
    """Per kept row: the next kept row's known heading and filled speed, then the rates."""
    w = Window.partitionBy(*params.track_keys()).orderBy(*_order(kept))
    df = (
        kept.withColumn("_h", known_heading())
        .withColumn("_next_h", F.lead("_h").over(w))
        .withColumn("_next_sog", F.lead(F.coalesce(F.col("SOG"), F.lit(0.0))).over(w))
    )
    return circular_rates(df)


def circular_rates(df: DataFrame) -> DataFrame:
    """Rates from ``_h``, ``_next_h`` and ``_next_sog``: acceleration and the wrapped turn rate."""
    turn = F.pmod(F.col("_next_h") - F.col("_h") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return (
        df.withColumn("SOG", F.coalesce(F.col("SOG"), F.lit(0.0)))
        .withColumn("_turn", F.when(turn == -180.0, F.lit(180.0)).otherwise(turn))
        .withColumn("acceleration", div(F.col("_next_sog") - F.col("SOG"), F.col("delta_sec")))
        .withColumn("bearing_rate", div(F.col("_turn"), F.col("delta_sec")))
        .withColumn("_rad", F.radians("_h"))
    )


def circular_means(points: DataFrame) -> DataFrame:
    """Per voyage key: plain means, and the heading as the direction of the mean unit vector."""
    keyed = points.where(F.col("voyage_id").isNotNull() & F.col("VesselName").isNotNull()
                         & F.col("MMSI").isNotNull() & F.col("VesselType").isNotNull())
    agg = keyed.groupBy("MMSI", "day", "voyage_id", "VesselName", "VesselType").agg(
        mean("LAT").alias("LAT"),
        mean("LON").alias("LON"),
        mean("SOG").alias("SOG"),
        F.avg(F.sin("_rad")).alias("_sin"),
        F.avg(F.cos("_rad")).alias("_cos"),
        mean("acceleration").alias("acceleration"),
        mean("bearing_rate").alias("bearing_rate"),
    )
    length = F.sqrt(F.col("_sin") * F.col("_sin") + F.col("_cos") * F.col("_cos"))
    direction = F.pmod(F.degrees(F.atan2(F.col("_sin"), F.col("_cos"))), F.lit(360.0))
    return agg.withColumn(
        "Heading", F.when(F.col("_sin").isNotNull() & (length >= F.lit(1e-9)), direction)
    ).select(*FEATURE_KEYS, "day", "LAT", "LON", "SOG", "Heading", "acceleration", "bearing_rate")
