"""Keyed pseudo-random draws that repeat whatever the partitioning.

``rand()`` depends on the partition a row lands in, so a rerun after an
executor loss, or with another partition count, would draw different values.
Every draw here is a pure function of a seed, a purpose and the row's key:
the first eight hex digits of ``md5('seed:purpose:key')`` read as an
unsigned 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_hash(seed, purpose: str, key) -> Column:
    """Unsigned 32-bit integer drawn from ``seed``, ``purpose`` and ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def keyed_uniform(seed, purpose: str, key) -> Column:
    """Uniform draw in [0, 1)."""
    return keyed_hash(seed, purpose, key) / F.lit(TWO_POW_32)


def keyed_cents(seed, purpose: str, key, low: float, high: float) -> Column:
    """Amount from ``low`` to ``high`` inclusive, in whole cents."""
    low_cents = int(round(low * 100))
    span = int(round(high * 100)) - low_cents + 1
    cents = F.pmod(keyed_hash(seed, purpose, key), F.lit(span)) + F.lit(low_cents)
    return (cents / F.lit(100.0)).cast("double")


def keyed_uuid(*parts) -> Column:
    """A UUID-shaped identifier derived from the md5 of the given columns."""
    digest = F.md5(F.concat_ws(":", *parts))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
