"""Rings of linked customers against a plain search, and points of compromise at bucket edges."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from fraudlake.operators.networks import compromised_merchants
from fraudlake.plans.detection import linked_customer_rings
from fraudlake.plans.zones import processed_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rings_match_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    columns = ("customer_id", "account_id", "device_fingerprint", "is_fraud")
    rows = [r for r in processed_rows(spark, root).select(*columns).collect() if r.customer_id]
    users, values = defaultdict(set), defaultdict(set)
    for r in rows:
        for key in (("account", r.account_id), ("device", r.device_fingerprint)):
            if key[1]:
                users[key].add(r.customer_id)
                values[r.customer_id].add(key)
    expected, seen = set(), set()
    for start in sorted(values):
        ring, pending = set(), [start]
        while pending:
            customer = pending.pop()
            if customer not in seen:
                seen.add(customer)
                ring.add(customer)
                pending.extend(c for key in values[customer] for c in users[key])
        if len(ring) > 1:
            inside = [r for r in rows if r.customer_id in ring]
            facts = (min(ring), len(ring), len(inside), sum(r.is_fraud is True for r in inside))
            expected |= {(c, *facts) for c in ring}
    found = [tuple(r) for r in linked_customer_rings(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_exposure_window_is_exact(spark):
    """Fraud counts strictly after the exposure, up to the last microsecond of the window, at another merchant."""
    start = datetime(2025, 3, 5, 11)
    delays = {
        "same time": (timedelta(0), "B", 0),
        "next": (timedelta(microseconds=1), "B", 1),
        "end": (timedelta(days=7), "B", 1),
        "past": (timedelta(days=7, microseconds=1), "B", 0),
        "own": (timedelta(days=1), "A", 0),
        "unknown": (timedelta(days=1), None, 1),
    }
    rows = [(c, "A", start, None) for c in delays]
    rows += [(c, merchant, start + wait, True) for c, (wait, merchant, _) in delays.items()]
    rows = spark.createDataFrame(rows, "customer_id string, merchant_id string, transaction_ts timestamp, is_fraud boolean")
    (found,) = compromised_merchants(rows).collect()
    assert tuple(found) == ("A", 6, 3, 0.5, 1.0)
    assert compromised_merchants(rows.limit(0)).count() == 0
