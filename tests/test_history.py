"""Payment history: bucket edges, equal times, and independence from later payments."""

import datetime as dt
import random

from fraudlake.operators.history import payment_history_features

SCHEMA = (
    "transaction_id string, customer_id string, transaction_ts timestamp, amount double, merchant_id string, "
    "country_code string, device_fingerprint string"
)


def payments(n):
    """Made-up payments; one customer has two thirds of them and many share a second."""
    rng = random.Random(n)
    start = dt.datetime(2025, 3, 1)
    return [
        (
            f"T{i}",
            rng.choice(["busy", "busy", ""]),
            start + dt.timedelta(seconds=rng.randrange(200)),
            rng.choice([1.0, 2.5, -3.0, float("nan"), 1e9]),
            *(rng.choice(["a", "b", "c", None]) for _ in range(3)),
        )
        for i in range(n)
    ]


def expected(rows):
    out = {}
    for t, customer, ts, _, *values in rows:
        past = [r for r in rows if r[1] == customer and r[2] < ts]
        amounts = [r[3] for r in past if r[3] == r[3]]
        since = (ts - max(r[2] for r in past)).total_seconds() if past else None
        new = [None if v is None else all(r[4 + k] != v for r in past) for k, v in enumerate(values)]
        out[t] = (customer, len(past), since, round(sum(amounts) / len(amounts), 3) if amounts else None, *new)
    return out


def found(spark, rows, bucket):
    result = payment_history_features(spark.createDataFrame(rows, SCHEMA), bucket).collect()
    return {r[0]: tuple(round(v, 3) if isinstance(v, float) else v for v in r[1:]) for r in result}


def test_history_over_buckets(spark):
    rows = payments(300)
    assert found(spark, rows, 7) == found(spark, rows, 3600) == expected(rows)


def test_later_payments_change_nothing(spark):
    rows = sorted(payments(120), key=lambda r: r[2])
    part = [r for r in rows if r[2] <= rows[60][2]]
    whole = found(spark, rows, 10)
    assert found(spark, part, 10) == {t: whole[t] for t, *_ in part}
