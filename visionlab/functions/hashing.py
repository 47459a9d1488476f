"""Seeded, partition-independent random draws.

Every random choice in the library (sample order, batch order, augmentation
parameters) is a pure function of ``(seed, key parts...)``: the md5 of the
parts joined by ':'. A draw therefore never changes when a task is retried or
the data is repartitioned, which a sequential random generator cannot promise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _part(p) -> Column:
    if isinstance(p, Column):
        return p.cast("string")
    return F.lit(str(p))


def seeded_md5(seed, *parts) -> Column:
    """md5 hex digest of ``seed:part1:part2...``."""
    return F.md5(F.concat_ws(":", _part(seed), *[_part(p) for p in parts]))


def seeded_hash32(seed, *parts) -> Column:
    """First 32 bits of the seeded md5 as a non-negative bigint."""
    return F.conv(F.substring(seeded_md5(seed, *parts), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed, *parts) -> Column:
    """Uniform draw in [0, 1) from the seeded md5."""
    return seeded_hash32(seed, *parts) / F.lit(TWO_POW_32)
