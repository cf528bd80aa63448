"""Country rules: the currency a payment country implies, and the countries
a geographic anomaly can move a payment to."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency of each payment country that has a fixed one.
CURRENCY_BY_COUNTRY = {
    "US": "USD",
    "GB": "GBP",
    "CA": "CAD",
    "DE": "EUR",
    "FR": "EUR",
    "SG": "SGD",
    "AE": "AED",
}

# Countries an injected geographic anomaly may move a payment to, in this order.
FOREIGN_COUNTRIES = ("US", "GB", "CA", "DE", "FR", "SG", "AE")


def currency_map() -> Column:
    """Literal map expression from country code to currency."""
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(CURRENCY_BY_COUNTRY.items())])


def currency_for_country(country, fallback=None) -> Column:
    """Currency of ``country`` by exact code, else the ``fallback`` column."""
    country = F.col(country) if isinstance(country, str) else country
    looked_up = F.try_element_at(currency_map(), country)
    if fallback is None:
        return looked_up
    fallback = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(looked_up, fallback)
