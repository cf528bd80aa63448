"""Velocity bursts are the same whatever the time bucket used to spread the
work, including runs that cross many bucket edges."""

import datetime as dt

import pytest

from fraudlake.operators.bursts import customer_velocity_features, velocity_bursts
from fraudlake.plans import detection
from fraudlake.plans.zones import feature_rows
from fraudlake.schemas import FEATURES
from oracle import assert_same


@pytest.mark.parametrize("bucket_seconds", [1, 2, 7, 3600, 86400])
def test_bucketing_does_not_change_bursts(spark, sf001, bucket_seconds):
    out = velocity_bursts(feature_rows(spark, sf001), bucket_seconds=bucket_seconds)
    assert_same(out, sf001, detection.VELOCITY_BURSTS_SQL)


def _row(customer, ts, merchant="M1", amount=1.0, fraud_type=None):
    values = {f.name: (None if f.nullable else 0) for f in FEATURES.fields}
    values["fraud_risk_band"] = "LOW"
    values.update(
        transaction_id=f"{customer}-{ts.isoformat()}-{merchant}",
        customer_id=customer,
        merchant_id=merchant,
        amount=amount,
        transaction_ts=ts,
        fraud_type=fraud_type,
        is_fraud=fraud_type is not None,
    )
    return tuple(values[f.name] for f in FEATURES.fields)


def test_runs_across_bucket_edges(spark):
    t0 = dt.datetime(2025, 3, 1, 0, 59, 58)
    step = dt.timedelta(milliseconds=500)
    rows = [_row("busy", t0 + i * step, merchant=f"M{i % 3}", fraud_type="VELOCITY") for i in range(12)]
    # exactly one second apart still continues a run; just over one second starts a new one
    rows += [_row("edge", t0 + dt.timedelta(seconds=i)) for i in range(6)]
    rows += [_row("gap", t0 + dt.timedelta(microseconds=1_000_001 * i)) for i in range(6)]
    rows += [_row("same", t0) for _ in range(5)]
    df = spark.createDataFrame(rows, FEATURES)
    for bucket in (1, 3600):
        got = {r["customer_id"]: r for r in velocity_bursts(df, bucket_seconds=bucket).collect()}
        assert set(got) == {"busy", "edge", "same"}
        assert got["busy"]["transactions"] == 12 and got["busy"]["merchants"] == 3
        assert got["busy"]["velocity_labelled"] == 12
        assert got["edge"]["transactions"] == 6
        assert got["same"]["transactions"] == 5


@pytest.mark.parametrize("windows", [{"1h": 3600, "24h": 86400}, {"short": 2, "long": 5}, {"a": 3, "b": 3}])
def test_velocity_windows_match_brute_force(spark, windows):
    t0 = dt.datetime(2025, 3, 1, 23, 59, 50)
    # made-up payments: ties, exact window edges, a NaN and a huge amount that later windows must not keep
    offsets = [0, 0, 1, 2, 3, 5, 5, 8, 10, 13, 3600, 3610, 7200, 86400, 86410, 90000, 200000]
    amounts = [float(i + 1) for i in range(len(offsets))]
    amounts[2], amounts[4] = float("nan"), 1e300
    rows = [
        _row(c, t0 + dt.timedelta(seconds=s), merchant=f"M{i}", amount=a)
        for c in ("x", "y")
        for i, (s, a) in enumerate(zip(offsets, amounts))
    ]
    got = customer_velocity_features(spark.createDataFrame(rows, FEATURES), windows, carry=("merchant_id",)).collect()
    assert len(got) == len(rows)
    for r in got:
        at = offsets[int(r["merchant_id"][1:])]
        for name, seconds in windows.items():
            inside = [a for s, a in zip(offsets, amounts) if at - seconds <= s <= at]
            assert r[f"transactions_{name}"] == len(inside)
            assert r[f"amount_{name}"] == pytest.approx(sum(inside), nan_ok=True)
