"""Shared devices against a comparison of all pairs, at once and over a stream that stops and starts."""

import datetime as dt
import json
import random
import time

import pytest

from fraudlake.operators.sharing import shared_uses
from fraudlake.schemas import STREAM_RECORDS
from fraudlake.streaming.records import stream_source
from fraudlake.streaming.sharing import read_shared, shared_devices

START = dt.datetime(2025, 3, 1, 23)


def made_up_uses(draw, n):
    """Few devices and customers, so that uses overlap; some share their time to the second."""
    return [(i, draw.choice("de"), draw.choice("abc"), START + dt.timedelta(seconds=60 * draw.randrange(400))) for i in range(n)]


def by_pairs(uses, minutes):
    found = {}
    for seq, device, customer, at in uses:
        others = [
            (t, s, c) for s, d, c, t in uses
            if d == device and c != customer and (t, s) < (at, seq) and t >= at - dt.timedelta(minutes=minutes)
        ]
        if others:
            found[seq] = (len({c for _, _, c in others}), max(others)[1])
    return found


@pytest.mark.parametrize("minutes", [1, 10, 90])
def test_uses_equal_all_pairs(spark, minutes):
    uses = made_up_uses(random.Random(minutes), 300)
    rows = [(seq, "device", device, customer, at) for seq, device, customer, at in uses + uses[:50]]
    frame = spark.createDataFrame(rows, "sequence_number long, shared string, shared_value string, customer_id string, arrival_ts timestamp")
    found = {r["sequence_number"]: (r["other_customers"], r["last_sequence_number"]) for r in shared_uses(frame, minutes).collect()}
    assert found == by_pairs(uses, minutes)


def test_stream_in_any_order_with_restarts(spark, scratch):
    uses = made_up_uses(random.Random(7), 200)
    records = [
        (seq, "s", customer, json.dumps({"customer_id": customer, "device_fingerprint": device, "account_id": ""}), at)
        for seq, device, customer, at in uses
    ]
    random.Random(8).shuffle(records)
    for part in (records[:90], records[60:150], records[150:]):
        columns = ["sequence_number", "shard_id", "partition_key", "data", "arrival_ts"]
        rows = spark.createDataFrame(part, "sequence_number long, shard_id string, partition_key string, data string, arrival_ts timestamp")
        assert set(STREAM_RECORDS.fieldNames()) == set(columns)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        time.sleep(0.1)
        source = stream_source(spark, f"{scratch}/in")
        shared_devices(source, f"{scratch}/out", f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    found = {r["sequence_number"]: (r["other_customers"], r["last_sequence_number"]) for r in read_shared(spark, f"{scratch}/out").collect()}
    assert found == by_pairs(uses, 10)
