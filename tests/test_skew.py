"""Results stay exact when one payment ID and one customer each hold about a
third of all rows, and the plans keep such keys from gathering in one task
before the shuffle. The hot rows are made up for the test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fraudlake.plans import detection, jobs, quality, reports
from fraudlake.plans.zones import processed_rows
from fraudlake.sources.tables import read_table
from oracle import assert_same

TABLES = ("customer_master", "account_master", "merchant_master")


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    folder = tempfile.mkdtemp(prefix="skewed-tables-")
    raw = read_table(spark, sf001, "raw_transactions")
    n = raw.count()
    one = raw.filter(F.col("transaction_id").isNotNull()).orderBy("transaction_id").limit(1)
    # one ID copied n // 2 times with differing amounts, times and arrival days
    i = F.col("i")
    copies = one.select(*[c for c in raw.columns], F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("i"))
    copies = copies.withColumns(
        {
            "amount": F.when(i % 7 == 0, F.lit(None)).otherwise(i / F.lit(100.0)),
            "day": F.lpad(((i % 28) + 1).cast("string"), 2, "0"),
            "transaction_ts": F.concat(
                F.lit("2025-03-"), F.lpad(((i % 28) + 1).cast("string"), 2, "0"), F.lit("T10:00:00Z")
            ),
        }
    ).drop("i")
    # one customer paying a third of all rows, one second apart
    hot = raw.filter(F.col("transaction_id").isNotNull()).limit(n // 2).withColumns(
        {
            "customer_id": F.lit("CUST-HOT"),
            "transaction_ts": F.date_format(
                F.timestamp_seconds(F.lit(1740787200) + F.monotonically_increasing_id() % 100000),
                "yyyy-MM-dd'T'HH:mm:ssXXX",
            ),
        }
    )
    raw.unionByName(copies).unionByName(hot).write.parquet(os.path.join(folder, "raw_transactions.parquet"))
    for name in TABLES:
        read_table(spark, sf001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


CHECKS = {
    "clean_raw_zone": (jobs.clean_raw_zone, jobs.CLEAN_RAW_ZONE_SQL),
    "stage_counts": (jobs.stage_counts, jobs.STAGE_COUNTS_SQL),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, jobs.QUARANTINE_REJECTED_ROWS_SQL),
    "quality_report": (quality.quality_report, quality.QUALITY_REPORT_SQL),
    "duplicate_conflicts": (quality.duplicate_conflicts, quality.DUPLICATE_CONFLICTS_SQL),
    "duplicate_transactions": (quality.duplicate_transactions, quality.DUPLICATE_TRANSACTIONS_SQL),
    "customer_risk_profile": (reports.customer_risk_profile, reports.CUSTOMER_RISK_PROFILE_SQL),
    "customer_threshold_flags": (reports.customer_threshold_flags, reports.CUSTOMER_THRESHOLD_FLAGS_SQL),
    "velocity_bursts": (detection.velocity_bursts, detection.VELOCITY_BURSTS_SQL),
    "customer_velocity_features": (
        detection.customer_velocity_features,
        detection.CUSTOMER_VELOCITY_FEATURES_SQL,
    ),
    "enrich_transactions": (quality.enrich_transactions, quality.ENRICH_TRANSACTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_exact_under_hot_keys(spark, skewed, name):
    fn, sql = CHECKS[name]
    assert_same(fn(spark, skewed), skewed, sql)


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_limits_each_key_before_the_shuffle(spark, skewed):
    plan = _plan(processed_rows(spark, skewed))
    before, _, after = plan.partition("Exchange hashpartitioning(transaction_id")
    assert "WindowGroupLimit" in before and "WindowGroupLimit" in after


def test_reports_aggregate_before_the_shuffle(spark, skewed):
    plan = _plan(reports.customer_risk_profile(spark, skewed))
    assert "partial_count" in plan and "partial_sum" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for fn, sql in (
            (reports.hourly_volume, reports.HOURLY_VOLUME_SQL),
            (reports.daily_band_counts, reports.DAILY_BAND_COUNTS_SQL),
            (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
        ):
            assert_same(fn(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_replicate_counts_exactly_and_spreads_large_counts(spark):
    from fraudlake.operators.clean import replicate

    rows = [("a", 0), ("b", 1), ("c", 3), ("d", 7), ("e", 10), ("f", None)]
    df = spark.createDataFrame(rows, "key string, n long")
    out = replicate(df, "n", chunk=3)
    counts = {r["key"]: r["count"] for r in out.groupBy("key").count().collect()}
    assert counts == {"b": 1, "c": 3, "d": 7, "e": 10}
    assert out.columns == ["key"]
    spread = out.filter(F.col("key") == "e").select(F.spark_partition_id().alias("p")).distinct()
    assert spread.count() > 1
