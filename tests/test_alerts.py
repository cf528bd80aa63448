"""Fraud cases on a stream: late payments that open, widen and join cases, across restarts."""

import datetime as dt
import json

from fraudlake.schemas import STREAM_RECORDS
from fraudlake.streaming import alerts
from fraudlake.streaming.records import stream_source

DRAIN = {"availableNow": True}
NOON = dt.datetime(2025, 3, 9, 23, 0)


def record(number, minute, payment=None, customer="C1", arrival=None, suspicious=True):
    """A made-up payment ``minute`` minutes after eleven at night; suspicious ones have the HIGH band."""
    fields = {
        "transaction_id": payment or f"T{number}",
        "customer_id": customer,
        "amount": 2000.0 if suspicious else 10.0,
        "transaction_ts": (NOON + dt.timedelta(minutes=minute)).isoformat(),
        "country_code": "FR",
        "registered_country": "US",
        "customer_risk_tier": "HIGH" if suspicious else "LOW",
        "is_online": suspicious,
    }
    return (number, "s", customer, json.dumps(fields), NOON + dt.timedelta(minutes=arrival or number))


def run(spark, folder, batches):
    """Drains the queries once for each batch of records, from the same checkpoints."""
    customers = spark.createDataFrame([("C1", "c1@example.org", "VERIFIED")], "customer_id string, email string, kyc_status string")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, STREAM_RECORDS).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        records = stream_source(spark, f"{folder}/in")
        alerts.first_payments(records, f"{folder}/a", f"{folder}/cp/a", DRAIN).awaitTermination()
        changes = spark.readStream.schema(alerts.FIRST_PAYMENTS).parquet(f"{folder}/a")
        alerts.daily_runs(changes, f"{folder}/b", f"{folder}/cp/b", trigger=DRAIN).awaitTermination()
        runs = spark.readStream.schema(alerts.DAY_RUNS).parquet(f"{folder}/b")
        alerts.fraud_alerts(runs, customers, f"{folder}/c", f"{folder}/cp/c", trigger=DRAIN).awaitTermination()
    delivered = spark.read.schema(alerts.ALERTS).parquet(f"{folder}/c")
    minutes = {
        (r["customer_id"], (r["opened_ts"] - NOON).seconds // 60): ((r["last_ts"] - NOON).seconds // 60, r["payments"], r["email"])
        for r in alerts.current_cases(delivered).collect()
    }
    return minutes, delivered.count()


def test_late_payments_join_cases_over_midnight(spark, scratch):
    first = [record(1, 0), record(2, 100), record(3, 130, customer="C2")]
    found, delivered = run(spark, scratch, [first])
    assert found == {("C1", 0): (0, 1, "c1@example.org"), ("C1", 100): (100, 1, "c1@example.org"), ("C2", 130): (130, 1, None)}
    late = [record(4, 50), record(5, 160, suspicious=False)]
    found, after = run(spark, scratch, [late, [record(1, 0)]])
    assert found == {("C1", 0): (100, 3, "c1@example.org"), ("C2", 130): (130, 1, None)}
    assert after == delivered + 2  # the joined case, and the one that became part of it


def test_an_earlier_copy_moves_a_payment(spark, scratch):
    """The copy that arrived first counts, even when it is read last and names another customer."""
    found, _ = run(spark, scratch, [[record(7, 0, "P")], [record(8, 30, "P", "C2", arrival=1)]])
    assert found == {("C2", 30): (30, 1, None)}


def test_five_payments_in_a_minute_are_suspicious():
    payments = [(i * 1_000_000, False, i % 3) for i in range(5)] + [(70_000_000, False, 4)]
    assert alerts.suspicious_runs(payments, 3_600_000_000) == [(0, 4_000_000, 5, 0, 2)]
    assert alerts.suspicious_runs(payments[1:], 3_600_000_000) == []


def test_quiet_days_are_not_searched(spark, scratch, monkeypatch):
    """Most days hold nothing suspicious; Spark tells without a Python call for each of them."""

    def searched(*_):
        raise AssertionError("a quiet day was searched")

    monkeypatch.setattr(alerts, "_day_runs", lambda gap: searched)
    quiet = [record(i, 90 * i, customer=f"C{i % 3}", suspicious=False) for i in range(12)]
    spark.createDataFrame(quiet, STREAM_RECORDS).write.parquet(f"{scratch}/in")
    records = stream_source(spark, f"{scratch}/in")
    alerts.first_payments(records, f"{scratch}/a", f"{scratch}/cp/a", DRAIN).awaitTermination()
    changes = spark.readStream.schema(alerts.FIRST_PAYMENTS).parquet(f"{scratch}/a")
    alerts.daily_runs(changes, f"{scratch}/b", f"{scratch}/cp/b", trigger=DRAIN).awaitTermination()
    assert spark.read.schema(alerts.DAY_RUNS).parquet(f"{scratch}/b").count() == 0
