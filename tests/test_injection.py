"""Labelled anomaly injection: the draws follow the keyed-hash rule exactly
(checked against a plain-Python computation), repeat under another
partitioning, and every injected row passes both label checks."""

import hashlib

from pyspark.sql import functions as F

from fraudlake.functions.currency import CURRENCY_BY_COUNTRY, FOREIGN_COUNTRIES
from fraudlake.operators.inject import (
    inject_fraud,
    inject_targeted,
    labelled_backtest_sample,
    velocity_burst,
)
from fraudlake.operators.quality import invalid_geo_condition, invalid_high_value_condition
from fraudlake.plans.zones import processed_rows


def same_values(a, b):
    return all(x == y or (x != x and y != y) for x, y in zip(a, b)) and len(a) == len(b)


def canon(rows):
    """Rows as sortable tuples with NaN made comparable."""
    return sorted((tuple("NaN" if v != v else v for v in r) for r in rows), key=str)


def keyed(seed, purpose, key):
    digest = hashlib.md5(f"{seed}:{purpose}:{key}".encode()).hexdigest()
    return int(digest[:8], 16)


def test_injection_matches_keyed_draws(spark, sf0001):
    base = processed_rows(spark, sf0001).filter(~F.col("is_fraud"))
    out = {r["transaction_id"]: r for r in inject_fraud(base, 7, 0.10, track="kind").collect()}
    before = {r["transaction_id"]: r for r in base.collect()}
    kinds = ("HIGH_VALUE", "GEO_ANOMALY", "VELOCITY")
    hits = 0
    for tid, row in before.items():
        got = out[tid]
        if keyed(7, "select", tid) / 2**32 < 0.10:
            hits += 1
            kind = kinds[keyed(7, "type", tid) % 3]
            assert got["fraud_type"] == kind and got["is_fraud"] is True and got["kind"] == kind
            if kind == "HIGH_VALUE":
                cents = keyed(7, "high_value_amount", tid) % 400001 + 100000
                assert got["amount"] == cents / 100
            elif kind == "VELOCITY":
                cents = keyed(7, "velocity_amount", tid) % 45001 + 5000
                assert got["amount"] == cents / 100
            else:
                choices = [c for c in FOREIGN_COUNTRIES if c != row["registered_country"]]
                country = choices[keyed(7, "geo_country", tid) % len(choices)]
                assert got["country_code"] == country
                assert got["currency"] == CURRENCY_BY_COUNTRY[country]
        else:
            assert got["kind"] is None
            assert same_values(tuple(got)[:-1], tuple(row))
    assert hits > 0


def test_injection_repeats_under_repartitioning(spark, sf0001):
    base = processed_rows(spark, sf0001)
    a = canon(labelled_backtest_sample(base, 3).collect())
    b = canon(labelled_backtest_sample(base.repartition(5), 3).collect())
    assert a == b


def test_injected_rows_pass_label_checks(spark, sf001):
    sample = labelled_backtest_sample(processed_rows(spark, sf001), 11)
    injected = sample.filter(F.col("is_fraud"))
    assert injected.filter(invalid_geo_condition() | invalid_high_value_condition()).count() == 0
    bursts = sample.filter(F.col("fraud_type") == "VELOCITY").groupBy("customer_id").count()
    assert bursts.count() > 0


def test_targeted_and_bursts(spark, sf0001):
    base = processed_rows(spark, sf0001)
    target = F.col("is_online") & ~F.col("is_fraud")
    out = inject_targeted(base, "HIGH_VALUE", target, 1)
    assert out.count() == base.count()
    changed = out.filter(target)
    assert changed.filter((F.col("amount") < 1000) | (F.col("amount") > 5000)).count() == 0
    assert changed.filter(F.col("fraud_type") != "HIGH_VALUE").count() == 0
    one = base.limit(3)
    burst = velocity_burst(one, 1, count=5)
    assert burst.count() == 15
    assert burst.select("transaction_id").distinct().count() == 15
    spans = burst.groupBy("customer_id", "merchant_id").agg(
        (F.unix_micros(F.max("transaction_ts")) - F.unix_micros(F.min("transaction_ts"))).alias("span")
    )
    assert all(r["span"] is None or r["span"] < 1_000_000 for r in spans.collect())
