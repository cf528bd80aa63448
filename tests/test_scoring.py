"""Boundary cases of cleaning and scoring, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlake.operators.clean import (
    clean_transactions,
    deduplicate,
    parse_timestamp,
    quarantine_rows,
    stage_counts,
)
from fraudlake.operators.features import score_transactions
from fraudlake.schemas import FLAG_COLUMNS, RAW


def raw_row(**kw):
    base = {
        "transaction_id": "T1",
        "customer_id": "C1",
        "account_id": "A1",
        "merchant_id": "M1",
        "merchant_category": "fuel",
        "amount": 10.0,
        "currency": "USD",
        "transaction_ts": "2024-08-01T12:00:00+00:00",
        "country_code": "US",
        "registered_country": "US",
        "is_online": False,
        "device_type": "POS",
        "device_fingerprint": "f",
        "customer_risk_tier": "LOW",
        "fraud_type": None,
        "is_fraud": False,
        "year": "2024",
        "month": "08",
        "day": "01",
    }
    base.update(kw)
    return tuple(base[f.name] for f in RAW.fields)


# (ts, country, registered, amount, tier, online) -> (flags, score, band)
SCORING_CASES = [
    (("2024-08-01T06:00:00+00:00", "US", "US", 1000.00, "LOW", False), ("00000", 0, "LOW")),
    (("2024-08-01T05:59:59.999999+00:00", "US", "US", -5.00, "MEDIUM", False), ("10000", 1, "LOW")),
    (("2024-08-01T23:59:59+00:00", "us", "US", 1000.01, "LOW", False), ("01100", 2, "MEDIUM")),
    (("2024-08-01T08:00:00+05:30", "GB", "GB", 10.00, "high", True), ("10011", 3, "MEDIUM")),
    (("2024-08-01T12:00:00+00:00", "DE", "CA", 2500.00, "HIGH", True), ("01111", 4, "HIGH")),
    (("2024-08-01T00:00:00+00:00", "SG", "US", 5000.00, "High", True), ("11111", 5, "HIGH")),
    (("2024-08-01T12:00:00+00:00", None, "US", 10.00, None, None), ("00000", 0, "LOW")),
    (("2024-08-01T12:00:00Z", "US", "US", float("nan"), "HIGH ", False), ("00100", 1, "LOW")),
]


@pytest.mark.parametrize("case,expected", SCORING_CASES)
def test_scoring_boundaries(spark, case, expected):
    ts, country, registered, amount, tier, online = case
    df = spark.createDataFrame(
        [
            raw_row(
                transaction_ts=ts,
                country_code=country,
                registered_country=registered,
                amount=amount,
                customer_risk_tier=tier,
                is_online=online,
            )
        ],
        RAW,
    )
    row = score_transactions(parse_timestamp(df)).first()
    flags = "".join(str(row[c]) for c in FLAG_COLUMNS)
    assert (flags, row["fraud_risk_score"], row["fraud_risk_band"]) == expected


def test_timestamp_parsing(spark):
    texts = [
        ("2025-03-01T10:00:00.123456+00:00", dt.datetime(2025, 3, 1, 10, 0, 0, 123456)),
        ("2025-03-01T10:00:00+00:00", dt.datetime(2025, 3, 1, 10)),
        ("2025-03-01T10:00:00Z", dt.datetime(2025, 3, 1, 10)),
        ("2025-03-01T10:00:00", dt.datetime(2025, 3, 1, 10)),
        ("2025-03-01T10:00:00.5-04:00", dt.datetime(2025, 3, 1, 14, 0, 0, 500000)),
        ("2025-03-02T01:30:00+05:30", dt.datetime(2025, 3, 1, 20)),
        ("2025-02-30T10:00:00+00:00", None),
        ("2025-03-12 25:61:00", None),
        ("2025-03-12 10:00:00", None),
        ("31/03/2025 10:15", None),
        ("not-a-time", None),
        ("TBD", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "transaction_ts string")
    got = [r[0] for r in parse_timestamp(df).collect()]
    assert got == [want for _, want in texts]


def test_cleaning_rules(spark):
    rows = [
        # a junk time is kept by cleaning and dropped by scoring
        raw_row(transaction_id="junk", transaction_ts="not-a-time"),
        # nulls in required columns drop the row
        raw_row(transaction_id=None),
        raw_row(transaction_id="nocust", customer_id=None),
        raw_row(transaction_id="noamount", amount=None),
        # empty customer and NaN amount stay
        raw_row(transaction_id="empty", customer_id=""),
        raw_row(transaction_id="nan", amount=float("nan")),
        # the complete copy wins over an earlier incomplete one
        raw_row(transaction_id="dup", amount=None, transaction_ts="2024-08-01T01:00:00+00:00"),
        raw_row(transaction_id="dup", amount=7.0, transaction_ts="2024-08-01T02:00:00+00:00"),
        # three copies on two dates: the earliest time wins, then the earliest date
        raw_row(transaction_id="tri", amount=1.0, day="02"),
        raw_row(transaction_id="tri", amount=2.0, day="01"),
        raw_row(transaction_id="tri", amount=3.0, day="01", transaction_ts="2024-08-01T13:00:00Z"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    clean = {r["transaction_id"]: r for r in clean_transactions(raw).collect()}
    assert set(clean) == {"junk", "empty", "nan", "dup", "tri"}
    assert clean["junk"]["transaction_ts"] is None
    assert clean["dup"]["amount"] == 7.0
    assert clean["tri"]["amount"] == 2.0 and clean["tri"]["day"] == "01"
    scored = {r["transaction_id"] for r in score_transactions(clean_transactions(raw)).collect()}
    assert scored == {"empty", "nan", "dup", "tri"}

    counts = {r["stage"]: r for r in stage_counts(raw).collect()}
    assert counts["raw"]["row_count"] == len(rows)
    assert counts["processed"]["row_count"] == 5
    assert counts["processed"]["dropped_duplicates"] == 3
    assert counts["processed"]["dropped_incomplete"] == 3
    assert counts["features"]["dropped_unscorable"] == 1

    reasons = sorted((r["reason"], r["transaction_id"]) for r in quarantine_rows(raw).collect())
    assert reasons == sorted(
        [
            ("null_id", None),
            ("incomplete", "nocust"),
            ("incomplete", "noamount"),
            ("duplicate", "dup"),
            ("duplicate", "tri"),
            ("duplicate", "tri"),
            ("unparseable_ts", "junk"),
        ]
    )


def test_cleaning_is_idempotent_and_partition_independent(spark, sf001):
    from fraudlake.plans.zones import raw_rows

    raw = raw_rows(spark, sf001)
    once = clean_transactions(raw)

    def canon(df):
        return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=str)

    assert canon(once) == canon(clean_transactions(raw.repartition(3)))
    again = deduplicate(once.withColumn("transaction_ts", F.col("transaction_ts")))
    assert again.count() == once.count()
