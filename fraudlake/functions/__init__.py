"""Column expressions shared by the operators."""

from fraudlake.functions.currency import (
    CURRENCY_BY_COUNTRY,
    FOREIGN_COUNTRIES,
    currency_for_country,
)
from fraudlake.functions.hashing import keyed_cents, keyed_hash, keyed_uniform, keyed_uuid
from fraudlake.functions.timestamps import (
    ISO_TIMESTAMP_PATTERN,
    arrival_date,
    date_partitions,
    parse_iso_utc,
    utc_date,
    utc_hour,
)

__all__ = [
    "CURRENCY_BY_COUNTRY",
    "FOREIGN_COUNTRIES",
    "ISO_TIMESTAMP_PATTERN",
    "arrival_date",
    "currency_for_country",
    "date_partitions",
    "keyed_cents",
    "keyed_hash",
    "keyed_uniform",
    "keyed_uuid",
    "parse_iso_utc",
    "utc_date",
    "utc_hour",
]
