"""Keyed pseudo-random numbers: the same key and seed always give the same number,
whatever the partitioning or row order, so samples are repeatable and checkable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, *parts: Column) -> Column:
    """First 8 hex digits of MD5('<seed>:<part1>:<part2>...') as an unsigned 32-bit integer
    (a bigint between 0 and 2^32 - 1)."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_fraction(seed: int, *parts: Column) -> Column:
    """``unit_hash`` scaled to [0, 1)."""
    return unit_hash(seed, *parts) / F.lit(float(2 ** 32))
