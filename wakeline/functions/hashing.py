"""Seeded hash split that any engine with md5 can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def split_hash(key: Column, seed: int = 123) -> Column:
    """First 8 hex digits of md5('<seed>#<key>') as an unsigned 32-bit number."""
    text = F.concat(F.lit(f"{seed}#"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_test_row(key: Column, seed: int = 123, test_fraction: float = 0.3) -> Column:
    """True when the row's hash falls below the test fraction of the 32-bit range."""
    return (split_hash(key, seed) / F.lit(TWO_POW_32)) < F.lit(float(test_fraction))
