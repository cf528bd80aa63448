"""Sources and sinks round trip: catalog tables, the gzip JSON-lines raw zone
with zero-padded partitions, JSON-array batch files, and JSON-lines exports
with explicit nulls and microsecond times."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fraudlake.plans.zones import raw_rows
from fraudlake.schemas import PARTITION_COLUMNS, RAW
from fraudlake.sources import scan_catalog, scan_json_array, scan_raw, sink_json
from fraudlake.sources.files import TIMESTAMP_FORMAT


def canon(rows):
    return sorted((tuple("NaN" if v != v else v for v in r) for r in rows), key=str)


def test_catalog_table(spark, sf0001):
    raw = raw_rows(spark, sf0001)
    raw.createOrReplaceGlobalTempView("landed_payments")
    assert canon(scan_catalog(spark, "global_temp", "landed_payments").collect()) == canon(raw.collect())


def test_raw_zone_round_trip_keeps_padded_partitions(spark, sf0001, scratch):
    raw = raw_rows(spark, sf0001)
    path = os.path.join(scratch, "raw")
    (
        raw.write.mode("overwrite")
        .option("compression", "gzip")
        .option("ignoreNullFields", False)
        .partitionBy(*PARTITION_COLUMNS)
        .json(path)
    )
    back = scan_raw(spark, path)
    assert back.columns == RAW.fieldNames()
    assert back.filter(F.col("month") == "03").count() > 0
    assert canon(back.collect()) == canon(raw.collect())


def test_json_array_files(spark, scratch):
    # made-up batch file for the test
    rows = [
        {"transaction_id": "t1", "amount": 1000.0, "is_fraud": True, "fraud_type": "HIGH_VALUE"},
        {"transaction_id": "t2", "amount": None, "is_fraud": False, "fraud_type": None},
    ]
    path = os.path.join(scratch, "batches")
    os.makedirs(path)
    with open(os.path.join(path, "batch.json"), "w") as fh:
        json.dump(rows, fh, indent=2)
    back = {r["transaction_id"]: r for r in scan_json_array(spark, path).collect()}
    assert back["t1"]["amount"] == 1000.0 and back["t1"]["is_fraud"] is True
    assert back["t2"]["amount"] is None and back["t2"]["fraud_type"] is None


def test_json_export_keeps_nulls_and_microseconds(spark, scratch):
    when = dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    df = spark.createDataFrame([("t1", None, when)], "transaction_id string, fraud_type string, transaction_ts timestamp")
    path = os.path.join(scratch, "export")
    sink_json(df, path)
    lines = [
        json.loads(line)
        for name in os.listdir(path)
        if name.endswith(".json")
        for line in open(os.path.join(path, name))
    ]
    assert lines == [
        {"transaction_id": "t1", "fraud_type": None, "transaction_ts": "2025-03-01T10:00:00.123456+00:00"}
    ]
    back = spark.read.schema(df.schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path).first()
    assert back["transaction_ts"] == when
