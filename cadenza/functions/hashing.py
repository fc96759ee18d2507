"""Portable, partition-independent hashes.

The hash of a key is the first 8 hex digits of the lowercase MD5 of a text
key, read as an unsigned 32-bit integer.  It depends only on the key text, so
samples, seeds and splits built from it do not change with partitioning,
row order or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_prefix_hash(*parts: Column | str) -> Column:
    """Hash of ``concat_ws(':', parts...)`` as a bigint in [0, 2^32)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    key = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: int, *parts: Column | str) -> Column:
    """Hash of the text ``'<seed>:<part1>:<part2>...'``."""
    return md5_prefix_hash(F.lit(str(seed)), *parts)


def uniform_draw(seed: int, *parts: Column | str) -> Column:
    """A repeatable uniform draw in [0, 1) per key."""
    return seeded_hash(seed, *parts) / F.lit(TWO_POW_32)
