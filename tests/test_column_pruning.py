"""Reports read only the payment columns they need, and still see the very
copies that the written zones hold."""

import pytest

from fraudlake.operators.clean import TIE_COLUMNS
from fraudlake.plans import backtest, detection, quality, reports
from fraudlake.plans.zones import processed_rows

# Columns that no report of the group may read.
UNREAD = {
    ("merchant_id", "account_id", "currency", "device_fingerprint"): (
        reports.risk_band_summary,
        reports.feature_preview,
        reports.flag_combinations,
        reports.flag_label_confusion,
        reports.rule_recall_by_fraud_type,
        reports.daily_band_counts,
        reports.customer_risk_profile,
        reports.hourly_volume,
        reports.kyc_tier_fraud,
        reports.high_amount_threshold_sweep,
        reports.score_with_master_data,
        reports.customer_amount_thresholds,
        reports.partition_inventory,
        quality.customer_attribute_drift,
        backtest.approx_distinct_customers_by_day,
        detection.customer_velocity_features,
    ),
    ("device_type", "device_fingerprint"): (
        reports.fraud_rate_by_category,
        reports.customer_daily_spend,
        reports.foreign_country_pairs,
        quality.enrich_transactions,
        quality.resolve_currency,
        quality.account_owner_mismatch,
        quality.suspended_account_activity,
        quality.merchant_category_mismatch,
        quality.currency_mismatch_by_country,
        backtest.approx_amount_quantiles_by_category,
        backtest.backtest_injected_detection,
        detection.velocity_bursts,
    ),
    ("device_fingerprint",): (reports.device_channel_mix,),
}


@pytest.mark.parametrize("unread", UNREAD, ids=lambda unread: f"without {unread[0]}")
def test_reports_leave_columns_unread(spark, sf0001, unread):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10000)
    try:
        for report in UNREAD[unread]:
            plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
            scans = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
            payments = [s for s in scans if "transaction_ts:" in s]
            assert payments, report.__name__
            assert not [c for c in unread for s in payments if f"{c}:" in s], report.__name__
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_fewer_columns_give_the_same_copies(spark, odd):
    full = processed_rows(spark, odd)
    for column in TIE_COLUMNS:
        few = processed_rows(spark, odd, column)
        want = full.select(few.columns)
        assert few.exceptAll(want).isEmpty() and want.exceptAll(few).isEmpty(), column
