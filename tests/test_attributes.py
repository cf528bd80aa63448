"""Attribute histories of made-up customers, with buckets from seconds to days."""

import datetime as dt
import random

import pytest

from fraudlake.operators.attributes import attribute_history, with_valid_attributes

START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("bucket_seconds", [3, 60, 86_400])
def test_each_payment_finds_the_values_of_its_time(spark, bucket_seconds):
    draw = random.Random(bucket_seconds)
    rows = [
        (f"t{i:03}", draw.choice(["a", "b", "", None]), START + dt.timedelta(seconds=draw.randrange(90)),
         draw.choice(["GB", "GB", "US", None]), draw.choice(["HIGH", "HIGH", "High", None, None]))
        for i in range(400)
    ]
    features = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_ts timestamp, registered_country string, customer_risk_tier string")

    def valid(customer, at, field):
        past = [(r[2], r[0], r[field]) for r in rows if r[1] == customer and r[2] <= at and r[field] is not None]
        return max(past)[2] if past else None

    wanted = {r[0]: (valid(r[1], r[2], 3), valid(r[1], r[2], 4)) if r[1] else (None, None) for r in rows}
    found = with_valid_attributes(features, bucket_seconds).collect()
    assert len(found) == len(rows)
    assert {r["transaction_id"]: (r["valid_registered_country"], r["valid_customer_risk_tier"]) for r in found} == wanted

    spans = sorted(attribute_history(features, bucket_seconds).collect(), key=lambda r: (r[0], r[1]))
    for customer in "ab":
        own = [s for s in spans if s["customer_id"] == customer]
        assert own[-1]["valid_to"] is None
        for span, after in zip(own, own[1:]):
            assert span["valid_to"] == after["valid_from"] and span[3:5] != after[3:5]
        for span in own:
            inside = [r for r in rows if r[1] == customer and span["valid_from"] <= r[2] and not (span["valid_to"] and r[2] >= span["valid_to"])]
            assert len(inside) == span["payments"] and {wanted[r[0]] for r in inside} == {tuple(span[3:5])}
    assert {s["customer_id"] for s in spans} == {"a", "b"}
