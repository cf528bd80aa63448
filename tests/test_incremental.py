"""Incremental cleaning: partition refresh and history merge are repeatable
and survive a stop midway."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fraudlake.functions.timestamps import arrival_date
from fraudlake.operators.clean import clean_transactions
from fraudlake.plans.jobs import read_history, refresh_partitions, run_clean_job, upsert_history
from fraudlake.plans.zones import raw_rows
from fraudlake.schemas import PROCESSED, RAW
from fraudlake.sources.files import scan_processed


def canon(df):
    return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=str)


def before(day):
    return arrival_date() < F.lit(day)


def test_refresh_twice_gives_the_same_zone(spark, sf001, scratch):
    raw = raw_rows(spark, sf001)
    cut = dt.date(2025, 3, 20)
    zone = os.path.join(scratch, "zone")
    run_clean_job(spark, raw.filter(before(cut)), zone)
    old = canon(scan_processed(spark, zone, PROCESSED))
    refresh_partitions(spark, raw.filter(~before(cut)), zone)
    once = canon(scan_processed(spark, zone, PROCESSED))
    refresh_partitions(spark, raw.filter(~before(cut)), zone)
    twice = canon(scan_processed(spark, zone, PROCESSED))
    assert once == twice
    kept = canon(scan_processed(spark, zone, PROCESSED).filter(before(cut)))
    assert kept == old


def test_history_merge_is_repeatable_and_survives_a_stop(spark, sf001, scratch):
    raw = raw_rows(spark, sf001)
    first, second = raw.filter(before(dt.date(2025, 3, 15))), raw.filter(~before(dt.date(2025, 3, 15)))
    want = canon(clean_transactions(raw))

    history = os.path.join(scratch, "history")
    assert read_history(spark, history).count() == 0
    upsert_history(spark, history, first, "2025-03-01")
    after_first = canon(read_history(spark, history))
    assert after_first == canon(clean_transactions(first))
    # a stopped merge leaves only a hidden staging folder behind; readers ignore it
    clean_transactions(second).write.parquet(os.path.join(history, ".spark-staging-stopped", "slice=2025-03-15"))
    assert canon(read_history(spark, history)) == after_first
    upsert_history(spark, history, second, "2025-03-15")
    assert canon(read_history(spark, history)) == want
    # merging a slice again, even an older one, changes nothing
    upsert_history(spark, history, first, "2025-03-01")
    assert canon(read_history(spark, history)) == want


def test_better_copies_replace_those_of_earlier_slices(spark, scratch):
    # made-up copies in a later slice: one with a later time, one with an earlier time, one with the same time
    def payments(day, *rows):
        fields = [f"{v!r} AS {k}" for k, v in {"customer_id": "C", "year": "2025", "month": "03", "day": day}.items()]
        found = spark.createDataFrame(rows, "transaction_id string, transaction_ts string, amount double").selectExpr("*", *fields)
        return spark.createDataFrame([], RAW).unionByName(found, allowMissingColumns=True)

    history = os.path.join(scratch, "copies")
    hours = {h: f"2025-03-01T{h:02}:00:00Z" for h in (3, 5, 9)}
    upsert_history(spark, history, payments("01", ("late", hours[5], 1.0), ("early", hours[5], 1.0), ("same", hours[5], 1.0), ("none", "?", 1.0)), "a")
    upsert_history(spark, history, payments("02", ("late", hours[9], 2.0), ("early", hours[3], 2.0), ("same", hours[5], 2.0), ("none", hours[9], 2.0)), "b")
    found = {r["transaction_id"]: (r["day"], r["amount"]) for r in read_history(spark, history).collect()}
    assert found == {"late": ("01", 1.0), "early": ("02", 2.0), "same": ("01", 1.0), "none": ("02", 2.0)}
