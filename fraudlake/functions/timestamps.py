"""Time expressions that do not depend on the session time zone.

Payments carry ISO-8601 text. Parsing and the hour and date rules are defined
in UTC, so these expressions work on the UTC instant directly instead of
relying on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Accepted payment times: date 'T' time, an optional fraction of up to six
# digits and an optional 'Z' or +hh:mm / -hh:mm offset. Anything else is null.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(text) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC.

    Impossible dates (``2025-02-30``) and out-of-range times give null, as
    does every text that is not in the accepted form, so a bad value never
    fails the job.
    """
    text = _col(text)
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast(TimestampType()))


def utc_hour(ts) -> Column:
    """Hour of day 0-23 of a timestamp, in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp, in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def arrival_date(year="year", month="month", day="day") -> Column:
    """The date formed by the zero-padded arrival partitions."""
    return F.make_date(_col(year).cast("int"), _col(month).cast("int"), _col(day).cast("int"))


def date_partitions(date) -> list[Column]:
    """Zero-padded ``year``, ``month`` and ``day`` text of a date column."""
    date = _col(date)
    return [
        F.lpad(F.year(date).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(date).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0").alias("day"),
    ]
