"""Stream jobs: decoding rules, exactly-once landing across a stop and a
restart, and agreement of landed plus quarantined records with the input."""

import os
import tempfile

from pyspark.sql import functions as F

from fraudlake.schemas import STREAM_RECORDS
from fraudlake.streaming import jobs
from fraudlake.streaming.records import (
    LANDED_TEXT,
    decode_records,
    encode_stream_records,
    stream_source,
)
from fraudlake.plans.zones import raw_rows
from fraudlake.sources.tables import read_table

DATA = [
    # made-up records for the test: good, cut short, broken, empty, blank, empty object,
    # an unknown field, a number where text is expected, a wrong-typed amount, an array
    '{"transaction_id": "a", "customer_id": "C", "amount": 12.5, "is_online": true}',
    '{"transaction_id": "b", "customer_id": "C", "amount": 1',
    "{oops",
    "",
    "   ",
    "{}",
    '{"transaction_id": "c", "extra": "xxxxxxxx", "is_fraud": false}',
    '{"transaction_id": 7, "amount": "12.5"}',
    '{"transaction_id": "d", "amount": "lots"}',
    '[{"transaction_id": "e"}]',
    '{"transaction_id": "f"},"end"]',
]


def test_decode_rules(spark):
    df = spark.createDataFrame([(d,) for d in DATA], "data string")
    rows = decode_records(df).collect()
    ok = [r["decode_ok"] for r in rows]
    assert ok == [True, False, False, False, False, True, True, True, True, False, False]
    assert rows[0]["amount"] == 12.5 and rows[0]["is_online"] is True
    assert rows[6]["transaction_id"] == "c" and rows[6]["is_fraud"] is False
    assert rows[7]["transaction_id"] == "7" and rows[7]["amount"] == 12.5
    assert rows[8]["transaction_id"] == "d" and rows[8]["amount"] is None
    assert all(r["transaction_id"] is None for r, good in zip(rows, ok) if not good)


def test_encode_round_trip(spark, odd):
    raw = raw_rows(spark, odd)
    encoded = encode_stream_records(raw)
    assert encoded.count() == raw.count()
    assert encoded.filter(F.col("value").contains("\n")).count() == 0
    keys = encoded.select("key").distinct().collect()
    assert all(k["key"] not in (None, "") for k in keys)
    decoded = decode_records(encoded, data="value")
    fields = [c for c in raw.columns if c not in ("year", "month", "day")]
    # every payment decodes back to the same sixteen fields (NaN equal to NaN)
    left = raw.select(*fields)
    right = decoded.select(*fields)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def _split_stream(spark, root, parts):
    """Copies the stream table into several files, in sequence order, as a stream input folder."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    records = read_table(spark, root, "stream_records")
    bounds = records.approxQuantile("sequence_number", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("sequence_number") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("sequence_number") <= edges[i + 1])
        records.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    flat = tempfile.mkdtemp(prefix="stream-files-")
    for i in range(parts):
        src = os.path.join(folder, f"part{i}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(flat, f"{i:03d}-{name}"))
    return flat


def test_landing_survives_restart(spark, sf0001):
    source_dir = _split_stream(spark, sf0001, 4)
    out = tempfile.mkdtemp(prefix="landing-")
    one_file = {"maxFilesPerTrigger": "1"}

    def records():
        return stream_source(spark, source_dir, options=one_file)

    # first run: stop after the first micro-batch
    first = jobs.land_raw(records(), f"{out}/raw", f"{out}/cp/raw", {"processingTime": "0 seconds"})
    while first.lastProgress is None:
        first.awaitTermination(0.2)
    first.stop()
    # restart from the checkpoint and drain; then drain again, which must add nothing
    for _ in range(2):
        jobs.land_raw(records(), f"{out}/raw", f"{out}/cp/raw", {"availableNow": True}).awaitTermination()
        jobs.quarantine_errors(
            records(), f"{out}/errors", f"{out}/cp/errors", {"availableNow": True}
        ).awaitTermination()

    landed = spark.read.schema(LANDED_TEXT).text(f"{out}/raw")
    errors = spark.read.parquet(f"{out}/errors")
    distinct = read_table(spark, sf0001, "stream_records").dropDuplicates(["sequence_number"])
    assert landed.count() + errors.count() == distinct.count()
    want = distinct.join(errors.select("sequence_number"), "sequence_number", "left_anti")
    assert sorted(r[0] for r in landed.select("value").collect()) == sorted(
        r[0] for r in want.select("data").collect()
    )
    assert errors.select("sequence_number").distinct().count() == errors.count()


def _stop_after_first_batch(query):
    while query.lastProgress is None and query.isActive:
        query.awaitTermination(0.2)
    query.stop()


def _canon(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stateful_jobs_survive_restart(spark, sf0001):
    source_dir = _split_stream(spark, sf0001, 4)

    def records(one_file):
        return stream_source(spark, source_dir, options={"maxFilesPerTrigger": "1"} if one_file else None)

    def run(job, interrupted):
        out = tempfile.mkdtemp(prefix="stateful-")
        if interrupted:
            _stop_after_first_batch(
                job(records(True), f"{out}/out", f"{out}/cp", trigger={"processingTime": "0 seconds"})
            )
        job(records(False), f"{out}/out", f"{out}/cp", trigger={"availableNow": True}).awaitTermination()
        return out

    # running band counts
    a, b = run(jobs.band_counts, False), run(jobs.band_counts, True)
    assert _canon(spark.read.parquet(f"{a}/out")) == _canon(spark.read.parquet(f"{b}/out"))
    # per-ID first copies and per-window velocity state, read through their changelogs
    a, b = run(jobs.first_copies, False), run(jobs.first_copies, True)
    final = [jobs.latest_state(spark.read.parquet(f"{d}/out"), ["transaction_id"]) for d in (a, b)]
    assert _canon(final[0]) == _canon(final[1])
    a, b = run(jobs.customer_windows, False), run(jobs.customer_windows, True)
    final = [jobs.velocity_windows(spark.read.parquet(f"{d}/out"), 1) for d in (a, b)]
    assert _canon(final[0]) == _canon(final[1])


def test_records_of_a_connector_are_mapped_to_the_record_layout(spark, scratch):
    columns = {
        "sequence_number": "value",
        "data": "concat('{\"transaction_id\":\"T', value, '\"}\n')",
        "arrival_ts": "timestamp",
    }
    records = stream_source(spark, fmt="rate-micro-batch", options={"rowsPerBatch": "7"}, columns=columns)
    assert records.schema.names == STREAM_RECORDS.names
    query = jobs.decode_to_table(records, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    ids = {r["transaction_id"] for r in spark.read.parquet(f"{scratch}/out").filter("decode_ok").collect()}
    assert ids >= {f"T{i}" for i in range(7)}
