"""Leg geometry: equirectangular distance in nautical miles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def lon_difference(lon1: Column, lon2: Column, wrap: bool = False) -> Column:
    d = F.abs(lon2 - lon1)
    if wrap:
        d = F.least(d, F.lit(360.0) - d)
    return d


def leg_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column, wrap_longitude: bool = False) -> Column:
    """sqrt((60 |dLAT|)^2 + (60 |dLON| cos(pi (LAT1 + LAT2) / 360))^2).

    One degree of latitude is 60 nautical miles; longitude shrinks with the
    cosine of the mean latitude. Without ``wrap_longitude`` a leg across the
    180 degree meridian goes the long way round. NULL when any input is NULL.
    """
    north = F.lit(60.0) * F.abs(lat1 - lat2)
    east = F.lit(60.0) * lon_difference(lon1, lon2, wrap_longitude) * F.cos(F.lit(math.pi) * (lat1 + lat2) / F.lit(360.0))
    return F.sqrt(north * north + east * east)
