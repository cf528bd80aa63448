"""Every query with reference SQL returns the same rows as DuckDB, on the
regular tables and on the small tables with nulls, repeats and odd keys."""

import pytest

from fraudlake.plans import backtest, detection, exports, jobs, publishing, quality, reports, streams
from oracle import assert_same

PAIRS = {
    "compromised_merchants": (detection.compromised_merchants, detection.COMPROMISED_MERCHANTS_SQL),
    "clean_raw_zone": (jobs.clean_raw_zone, jobs.CLEAN_RAW_ZONE_SQL),
    "score_feature_zone": (jobs.score_feature_zone, jobs.SCORE_FEATURE_ZONE_SQL),
    "stage_counts": (jobs.stage_counts, jobs.STAGE_COUNTS_SQL),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, jobs.QUARANTINE_REJECTED_ROWS_SQL),
    "refresh_processed_partitions": (
        jobs.refresh_processed_partitions,
        jobs.REFRESH_PROCESSED_PARTITIONS_SQL,
    ),
    "upsert_processed_history": (jobs.upsert_processed_history, jobs.UPSERT_PROCESSED_HISTORY_SQL),
    "risk_band_summary": (reports.risk_band_summary, reports.RISK_BAND_SUMMARY_SQL),
    "feature_preview": (reports.feature_preview, reports.FEATURE_PREVIEW_SQL),
    "flag_combinations": (reports.flag_combinations, reports.FLAG_COMBINATIONS_SQL),
    "flag_label_confusion": (reports.flag_label_confusion, reports.FLAG_LABEL_CONFUSION_SQL),
    "rule_recall_by_fraud_type": (
        reports.rule_recall_by_fraud_type,
        reports.RULE_RECALL_BY_FRAUD_TYPE_SQL,
    ),
    "daily_band_counts": (reports.daily_band_counts, reports.DAILY_BAND_COUNTS_SQL),
    "fraud_rate_by_category": (reports.fraud_rate_by_category, reports.FRAUD_RATE_BY_CATEGORY_SQL),
    "merchant_risk_ranking": (reports.merchant_risk_ranking, reports.MERCHANT_RISK_RANKING_SQL),
    "customer_risk_profile": (reports.customer_risk_profile, reports.CUSTOMER_RISK_PROFILE_SQL),
    "top_risky_customers": (reports.top_risky_customers, reports.TOP_RISKY_CUSTOMERS_SQL),
    "hourly_volume": (reports.hourly_volume, reports.HOURLY_VOLUME_SQL),
    "device_channel_mix": (reports.device_channel_mix, reports.DEVICE_CHANNEL_MIX_SQL),
    "customer_daily_spend": (reports.customer_daily_spend, reports.CUSTOMER_DAILY_SPEND_SQL),
    "foreign_country_pairs": (reports.foreign_country_pairs, reports.FOREIGN_COUNTRY_PAIRS_SQL),
    "kyc_tier_fraud": (reports.kyc_tier_fraud, reports.KYC_TIER_FRAUD_SQL),
    "high_amount_threshold_sweep": (
        reports.high_amount_threshold_sweep,
        reports.HIGH_AMOUNT_THRESHOLD_SWEEP_SQL,
    ),
    "score_with_master_data": (reports.score_with_master_data, reports.SCORE_WITH_MASTER_DATA_SQL),
    "customer_amount_thresholds": (
        reports.customer_amount_thresholds,
        reports.CUSTOMER_AMOUNT_THRESHOLDS_SQL,
    ),
    "customer_threshold_flags": (
        reports.customer_threshold_flags,
        reports.CUSTOMER_THRESHOLD_FLAGS_SQL,
    ),
    "amount_profile_by_currency": (
        reports.amount_profile_by_currency,
        reports.AMOUNT_PROFILE_BY_CURRENCY_SQL,
    ),
    "late_arrivals": (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    "raw_retention_window": (reports.raw_retention_window, reports.RAW_RETENTION_WINDOW_SQL),
    "partition_inventory": (reports.partition_inventory, reports.PARTITION_INVENTORY_SQL),
    "quality_report": (quality.quality_report, quality.QUALITY_REPORT_SQL),
    "quality_report_by_day": (quality.quality_report_by_day, quality.QUALITY_REPORT_BY_DAY_SQL),
    "duplicate_transactions": (quality.duplicate_transactions, quality.DUPLICATE_TRANSACTIONS_SQL),
    "duplicate_conflicts": (quality.duplicate_conflicts, quality.DUPLICATE_CONFLICTS_SQL),
    "fraud_distribution": (quality.fraud_distribution, quality.FRAUD_DISTRIBUTION_SQL),
    "label_balance": (quality.label_balance, quality.LABEL_BALANCE_SQL),
    "invalid_geo_labels": (quality.invalid_geo_labels, quality.INVALID_GEO_LABELS_SQL),
    "invalid_high_value_labels": (
        quality.invalid_high_value_labels,
        quality.INVALID_HIGH_VALUE_LABELS_SQL,
    ),
    "inconsistent_fraud_labels": (
        quality.inconsistent_fraud_labels,
        quality.INCONSISTENT_FRAUD_LABELS_SQL,
    ),
    "orphan_references": (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "customer_accounts": (quality.customer_accounts, quality.CUSTOMER_ACCOUNTS_SQL),
    "customers_without_accounts": (
        quality.customers_without_accounts,
        quality.CUSTOMERS_WITHOUT_ACCOUNTS_SQL,
    ),
    "accounts_without_customer": (
        quality.accounts_without_customer,
        quality.ACCOUNTS_WITHOUT_CUSTOMER_SQL,
    ),
    "enrich_transactions": (quality.enrich_transactions, quality.ENRICH_TRANSACTIONS_SQL),
    "resolve_currency": (quality.resolve_currency, quality.RESOLVE_CURRENCY_SQL),
    "account_owner_mismatch": (quality.account_owner_mismatch, quality.ACCOUNT_OWNER_MISMATCH_SQL),
    "suspended_account_activity": (
        quality.suspended_account_activity,
        quality.SUSPENDED_ACCOUNT_ACTIVITY_SQL,
    ),
    "merchant_category_mismatch": (
        quality.merchant_category_mismatch,
        quality.MERCHANT_CATEGORY_MISMATCH_SQL,
    ),
    "customer_attribute_drift": (
        quality.customer_attribute_drift,
        quality.CUSTOMER_ATTRIBUTE_DRIFT_SQL,
    ),
    "customer_attribute_history": (
        quality.customer_attribute_history,
        quality.CUSTOMER_ATTRIBUTE_HISTORY_SQL,
    ),
    "currency_mismatch_by_country": (
        quality.currency_mismatch_by_country,
        quality.CURRENCY_MISMATCH_BY_COUNTRY_SQL,
    ),
    "approx_top_merchants": (backtest.approx_top_merchants, backtest.APPROX_TOP_MERCHANTS_SQL),
    "validate_json_batches": (exports.validate_json_batches, exports.VALIDATE_JSON_BATCHES_SQL),
    "publish_validated_batches": (
        publishing.publish_validated_batches,
        publishing.PUBLISH_VALIDATED_BATCHES_SQL,
    ),
    "velocity_bursts": (detection.velocity_bursts, detection.VELOCITY_BURSTS_SQL),
    "customer_velocity_features": (
        detection.customer_velocity_features,
        detection.CUSTOMER_VELOCITY_FEATURES_SQL,
    ),
    "payment_history_features": (
        detection.payment_history_features,
        detection.PAYMENT_HISTORY_FEATURES_SQL,
    ),
    "land_stream_raw": (streams.land_stream_raw, streams.LAND_STREAM_RAW_SQL),
    "stream_quarantine_records": (
        streams.stream_quarantine_records,
        streams.STREAM_QUARANTINE_RECORDS_SQL,
    ),
    "stream_decode_records": (streams.stream_decode_records, streams.STREAM_DECODE_RECORDS_SQL),
    "stream_score_live": (streams.stream_score_live, streams.STREAM_SCORE_LIVE_SQL),
    "stream_band_counts": (streams.stream_band_counts, streams.STREAM_BAND_COUNTS_SQL),
    "stream_arrival_counts": (streams.stream_arrival_counts, streams.STREAM_ARRIVAL_COUNTS_SQL),
    "stream_dedup_transactions": (
        streams.stream_dedup_transactions,
        streams.STREAM_DEDUP_TRANSACTIONS_SQL,
    ),
    "stream_late_records": (streams.stream_late_records, streams.STREAM_LATE_RECORDS_SQL),
    "stream_customer_velocity": (
        streams.stream_customer_velocity,
        streams.STREAM_CUSTOMER_VELOCITY_SQL,
    ),
    "stream_shared_devices": (streams.stream_shared_devices, streams.STREAM_SHARED_DEVICES_SQL),
    "stream_fraud_alerts": (streams.stream_fraud_alerts, streams.STREAM_FRAUD_ALERTS_SQL),
    "stream_to_feature_zone": (streams.stream_to_feature_zone, streams.STREAM_TO_FEATURE_ZONE_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf001, name):
    fn, sql = PAIRS[name]
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    fn, sql = PAIRS[name]
    assert_same(fn(spark, odd), odd, sql)
