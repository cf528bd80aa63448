"""Publishing batch files: the order of runs, repeated runs and stops leave the same payments."""

import json

from pyspark.sql import functions as F

from fraudlake.plans.publishing import held_files, publish_batches, published_payments


def body(*payments, customer="C"):
    """A made-up batch file with the given payment IDs and hours."""
    fields = {"customer_id": customer, "account_id": "A", "merchant_id": "M", "amount": 5.0}
    return json.dumps([fields | {"transaction_id": t, "transaction_ts": f"2025-03-01T{hour:02}:00:00Z"} for t, hour in payments])


FILES = [
    (1, "one", body(("x", 9), ("y", 2))),
    (2, "two", body(("x", 3), ("y", 2), ("z", 1))),
    (3, "held", body(("x", 1), customer="nobody")),
    (4, "cut", "[{"),
]


def test_any_order_and_repetition_gives_the_same_payments(spark, scratch):
    masters = [spark.createDataFrame([(key,)], f"{name}_id string") for name, key in (("customer", "C"), ("account", "A"), ("merchant", "M"))]
    files = spark.createDataFrame(FILES, "batch_id long, file_name string, body string")
    runs = {"once": [[1, 2, 3, 4]], "apart": [[2, 3], [1], [4, 2], [1, 2, 3, 4]]}
    for name, parts in runs.items():
        for part in parts:
            publish_batches(files.where(F.col("batch_id").isin(part)), *masters, f"{scratch}/{name}")
        rows = published_payments(spark, f"{scratch}/{name}").select("transaction_id", F.hour("transaction_ts"), "batch_id").collect()
        assert sorted(map(tuple, rows)) == [("x", 3, 2), ("y", 2, 1), ("z", 1, 2)]
        assert sorted(map(tuple, held_files(spark, f"{scratch}/{name}").collect())) == [(3, "held", "FAIL"), (4, "cut", "ERROR")]


def test_a_stop_before_the_verdicts_shows_nothing(spark, scratch):
    masters = [spark.createDataFrame([(key,)], f"{name}_id string") for name, key in (("customer", "C"), ("account", "A"), ("merchant", "M"))]
    files = spark.createDataFrame(FILES[:1], "batch_id long, file_name string, body string")
    publish_batches(files, *masters, f"{scratch}/whole")
    # what a run leaves that stopped between its two writes
    spark.read.parquet(f"{scratch}/whole/payments").write.parquet(f"{scratch}/stopped/payments")
    assert published_payments(spark, f"{scratch}/stopped").count() == 0
    publish_batches(files, *masters, f"{scratch}/stopped")
    assert published_payments(spark, f"{scratch}/stopped").count() == 2
