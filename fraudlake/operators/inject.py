"""Labelled anomaly injection into existing payments, for back-testing the rules.

Every draw is keyed on the transaction ID (see ``fraudlake.functions.hashing``),
so a seed gives the same rows whatever the partitioning, after a retry or a
rerun. Injection adds projections only; bursts add rows by ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.currency import FOREIGN_COUNTRIES, currency_for_country
from fraudlake.functions.hashing import keyed_cents, keyed_hash, keyed_uniform, keyed_uuid

FRAUD_TYPES = ("HIGH_VALUE", "GEO_ANOMALY", "VELOCITY")
HIGH_VALUE_RANGE = (1000.00, 5000.00)
VELOCITY_RANGE = (50.00, 500.00)


def _label(df: DataFrame, where: Column, fraud_type: str, changes: dict[str, Column]) -> DataFrame:
    where = F.coalesce(where, F.lit(False))
    updates = {name: F.when(where, value).otherwise(F.col(name)) for name, value in changes.items()}
    updates["fraud_type"] = F.when(where, F.lit(fraud_type)).otherwise(F.col("fraud_type"))
    updates["is_fraud"] = F.when(where, F.lit(True)).otherwise(F.col("is_fraud"))
    return df.withColumns(updates)


def inject_high_value(df: DataFrame, where: Column, seed) -> DataFrame:
    """Rows meeting ``where`` get an amount of 1000.00-5000.00 and the HIGH_VALUE label."""
    amount = keyed_cents(seed, "high_value_amount", "transaction_id", *HIGH_VALUE_RANGE)
    return _label(df, where, "HIGH_VALUE", {"amount": amount})


def foreign_country(seed, registered: str = "registered_country") -> Column:
    """One of the anomaly countries other than ``registered``, drawn by the row's key."""
    choices = F.filter(
        F.array(*[F.lit(c) for c in FOREIGN_COUNTRIES]),
        lambda c: ~c.eqNullSafe(F.col(registered)),
    )
    pick = F.pmod(keyed_hash(seed, "geo_country", "transaction_id"), F.size(choices)) + 1
    return F.element_at(choices, pick.cast("int"))


def inject_geo_anomaly(df: DataFrame, where: Column, seed) -> DataFrame:
    """Rows meeting ``where`` move to another country, take its currency and the GEO_ANOMALY label."""
    country = foreign_country(seed)
    return _label(
        df, where, "GEO_ANOMALY", {"country_code": country, "currency": currency_for_country(country)}
    )


def inject_velocity(df: DataFrame, where: Column, seed) -> DataFrame:
    """Rows meeting ``where`` get an amount of 50.00-500.00 and the VELOCITY label."""
    amount = keyed_cents(seed, "velocity_amount", "transaction_id", *VELOCITY_RANGE)
    return _label(df, where, "VELOCITY", {"amount": amount})


INJECTORS = {
    "HIGH_VALUE": inject_high_value,
    "GEO_ANOMALY": inject_geo_anomaly,
    "VELOCITY": inject_velocity,
}


def inject_targeted(df: DataFrame, fraud_type: str, where: Column, seed) -> DataFrame:
    """Turns the rows meeting ``where`` into labelled ``fraud_type`` cases."""
    return INJECTORS[fraud_type](df, where, seed)


def inject_fraud(
    df: DataFrame, seed, probability: float = 0.10, track: str | None = None
) -> DataFrame:
    """Selects rows with ``probability`` and gives each one of the three types, equally likely.

    With ``track``, a column of that name records the injected type (null
    for untouched rows).
    """
    selected = keyed_uniform(seed, "select", "transaction_id") < F.lit(probability)
    kind = F.pmod(keyed_hash(seed, "type", "transaction_id"), F.lit(len(FRAUD_TYPES)))
    out = df
    if track:
        out = out.withColumn(
            track,
            F.when(selected, F.element_at(F.array(*[F.lit(t) for t in FRAUD_TYPES]), (kind + 1).cast("int"))),
        )
    for i, fraud_type in enumerate(FRAUD_TYPES):
        out = INJECTORS[fraud_type](out, selected & (kind == i), seed)
    return out


def velocity_burst(df: DataFrame, seed, count: int = 5, gap_ms: int = 200) -> DataFrame:
    """Replaces each row by ``count`` VELOCITY copies with new IDs and fingerprints.

    Copy ``i`` happens ``i * gap_ms`` milliseconds after the original, so a
    burst of five with the default gap spans under one second.
    """
    copies = df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    key = F.col("transaction_id")
    shifted = copies.withColumns(
        {
            "transaction_id": keyed_uuid(F.lit(str(seed)), F.lit("burst_id"), key, F.col("_copy")),
            "device_fingerprint": keyed_uuid(
                F.lit(str(seed)), F.lit("burst_device"), key, F.col("_copy")
            ),
            "transaction_ts": F.timestamp_micros(
                F.unix_micros("transaction_ts") + F.col("_copy") * F.lit(gap_ms * 1000)
            ),
        }
    ).drop("_copy")
    return inject_velocity(shifted, F.lit(True), seed)


def mix_labelled(base: DataFrame, bursts: DataFrame, seed) -> DataFrame:
    """Concatenates both sets, keeping duplicates, in an order drawn from the seed.

    Rows are spread over partitions by a keyed hash and sorted by it inside
    each partition, so bursts are scattered through every output file
    without the sampling pass and range shuffle of a global sort.
    """
    mix = keyed_hash(seed, "mix", "transaction_id")
    both = base.unionByName(bursts).withColumn("_mix", mix)
    return both.repartition("_mix").sortWithinPartitions("_mix", "transaction_id").drop("_mix")


def labelled_backtest_sample(
    clean: DataFrame,
    seed,
    probability: float = 0.10,
    burst_count: int = 5,
    burst_share: float = 0.05,
) -> DataFrame:
    """A labelled back-test set from clean normal payments.

    A ``burst_share`` of the normal rows is replaced by velocity bursts; the
    remaining rows get fraud injected with ``probability``; both are mixed.
    """
    base = clean.filter(F.col("is_fraud") == F.lit(False))
    in_burst = keyed_uniform(seed, "burst", "transaction_id") < F.lit(burst_share)
    bursts = velocity_burst(base.filter(in_burst), seed, burst_count)
    rest = inject_fraud(base.filter(~in_burst), seed, probability)
    return mix_labelled(rest, bursts, seed)
