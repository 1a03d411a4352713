"""Training sets for the ship-type models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.voyage_features import FEATURE_KEYS, FEATURES, clean_features

# Ship type codes studied by the classifiers: fishing, military, pleasure craft, search and rescue.
STUDIED_TYPES = [30, 35, 37, 51]
# The two classes told apart by the random forest: pleasure craft and search and rescue.
FOREST_TYPES = [37, 51]
POINT_FEATURES = ["LAT", "LON", "SOG", "Heading"]
MOTION_FEATURES = ["SOG", "Heading"]
VOYAGE_FEATURES = FEATURES

FIRST_DAY = dt.date(2019, 1, 1)
FIFTH_DAY = dt.date(2019, 1, 5)
LAST_OF_MONTH = dt.date(2019, 1, 31)


def label_column(type_col: str = "VesselType"):
    """Class label as text: the integer type code, e.g. '37'."""
    return F.col(type_col).cast("int").cast("string")


def report_training_set(current: DataFrame, first_day=FIRST_DAY, last_day=FIFTH_DAY,
                        types=STUDIED_TYPES, keep_key: bool = False) -> DataFrame:
    """Current reports of files named for ``first_day``..``last_day`` and of the studied types.

    Late rows count under the file that brought them. Repeated rows stay.
    With ``keep_key`` a stable row identity ``row_key`` (from all report
    columns) is kept for hash splits.
    """
    rows = current.where(F.col("file_day").between(F.lit(first_day), F.lit(last_day)) & F.col("VesselType").isin(types))
    cols = [F.col("VesselType"), label_column().alias("label")] + [F.col(c) for c in POINT_FEATURES]
    if keep_key:
        key = F.concat_ws(
            "|", F.col("delivery_id").cast("string"), F.col("MMSI").cast("string"),
            F.unix_micros("BaseDateTime").cast("string"), F.xxhash64(*[F.col(c) for c in current.columns]).cast("string"),
        )
        cols.append(key.alias("row_key"))
    return rows.select(*cols)


def voyage_training_set(features: DataFrame, types=STUDIED_TYPES) -> DataFrame:
    """Clean voyage features of the studied types, with the label as text."""
    return clean_features(features).where(F.col("VesselType").isin(types)).select(
        *FEATURE_KEYS, label_column().alias("label"), *FEATURES, "day"
    )
