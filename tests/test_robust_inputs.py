"""Records and files as real producers write them: white space, odd texts, empty streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlake.plans import streams
from fraudlake.plans.jobs import refresh_partitions
from fraudlake.schemas import PROCESSED, RAW, STREAM_RECORDS
from fraudlake.operators.lookups import customers_without_accounts
from fraudlake.sources.files import scan_csv, scan_processed, sink_csv
from fraudlake.sources.tables import read_table
from fraudlake.streaming.records import is_json_object, is_one_json_value

GOOD = ['{"transaction_id":"a"}', '{"transaction_id":"b"}\n', '\t{"transaction_id":"c"} ', '{\n  "transaction_id": "d"\n}\r\n', "{}"]
BAD = ['{"a":1}{"b":2}', '{"a":1} junk}', "{'a':1}", '{"a":1', "", " \n", '{"a":1},{"b":2}', "[]", '"{"', "{oops", None]


def test_exactly_one_json_object(spark):
    df = spark.createDataFrame([(t, True) for t in GOOD] + [(t, False) for t in BAD], "data string, good boolean")
    wrong = df.where(is_json_object("data") != F.col("good"))
    assert [r["data"] for r in wrong.collect()] == []


def test_batch_bodies(spark):
    cases = [("[]", True), ("[{}]\n", True), ("[1,2]", True), ("[][]", False), ("[{}", False), ("{}", False), ("", False)]
    df = spark.createDataFrame(cases, "body string, good boolean")
    assert df.where(is_one_json_value("body", "[") != F.col("good")).isEmpty()


def stream_folder(spark, scratch, texts):
    now = dt.datetime(2025, 3, 7, 12)
    rows = [(i, "shardId-000000000000", "NO-CUSTOMER", t, now) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, STREAM_RECORDS).coalesce(1).write.parquet(f"{scratch}/stream_records.parquet")
    return scratch


def test_records_with_line_breaks_land_on_one_line(spark, scratch):
    landed = streams.land_stream_raw(spark, stream_folder(spark, scratch, GOOD)).collect()
    assert len(landed) == len(GOOD)
    assert all(r["value"].strip() for r in landed)
    assert '{   "transaction_id": "d" }' in {r["value"] for r in landed}


@pytest.mark.parametrize("texts", [["{}"], ["{oops"], []], ids=["no errors", "only errors", "empty"])
def test_streams_run_when_a_side_is_empty(spark, scratch, texts):
    root = stream_folder(spark, scratch, texts)
    good = texts == ["{}"]
    assert streams.land_stream_raw(spark, root).count() == good
    assert streams.stream_quarantine_records(spark, root).count() == len(texts) - good
    assert streams.stream_decode_records(spark, root).count() == len(texts)
    assert streams.stream_arrival_counts(spark, root).count() == len(texts)
    for job in (
        streams.stream_score_live,
        streams.stream_band_counts,
        streams.stream_dedup_transactions,
        streams.stream_late_records,
        streams.stream_customer_velocity,
        streams.stream_to_feature_zone,
    ):
        assert job(spark, root).count() == 0


def test_text_like_the_null_mark_survives_csv(spark, scratch):
    rows = [("a", "\\N"), ("b", None), ("c", ""), ("d", "\\\\N"), ("e", "\\x"), ("f", "N")]
    df = spark.createDataFrame(rows, "k string, v string")
    sink_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, scan_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows


def test_refresh_empties_a_date_whose_rows_moved(spark, scratch):
    def raw(*rows):
        names = ["transaction_id", "customer_id", "amount", "transaction_ts", "year", "month", "day"]
        full = [tuple(dict(zip(names, r)).get(f.name) for f in RAW.fields) for r in rows]
        return spark.createDataFrame(full, RAW)

    late = ("x", "CUST-1", 5.0, "2025-03-01T10:00:00Z", "2025", "03", "09")
    early = ("x", "CUST-1", 5.0, "2025-03-01T10:00:00Z", "2025", "03", "08")
    zone = f"{scratch}/zone"
    refresh_partitions(spark, raw(late), zone)
    refresh_partitions(spark, raw(late, early), zone)
    assert [r["day"] for r in scan_processed(spark, zone, PROCESSED).collect()] == ["08"]


def test_customers_without_active_accounts(spark, sf001):
    customers, accounts = read_table(spark, sf001, "customer_master"), read_table(spark, sf001, "account_master")
    found = {r["customer_id"] for r in customers_without_accounts(customers, accounts, active_only=True).collect()}
    active = {r["customer_id"] for r in accounts.where("account_status = 'ACTIVE'").collect()}
    assert found == {r["customer_id"] for r in customers.collect()} - active
