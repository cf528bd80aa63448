"""Reports over a table folder: fraud analytics of the feature zone and
profiles of the raw zone. Each function takes ``(spark, root)``.

The ``*_SQL`` constants state each report in DuckDB SQL over the tables
registered as views under their own names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fraudlake.operators import reports as ops
from fraudlake.operators.features import feature_preview as _preview
from fraudlake.plans.zones import (
    feature_rows,
    processed_rows,
    raw_rows,
    with_features,
    with_processed,
)
from fraudlake.session import shared_dir
from fraudlake.sources.tables import read_table


def risk_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many payments, and how much money, fall in each risk band."""
    return ops.risk_band_summary(feature_rows(spark, root, "is_fraud"))


RISK_BAND_SUMMARY_SQL = with_features(
    """SELECT fraud_risk_band, count(*) AS transactions, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud) AS fraud_labelled
FROM features GROUP BY fraud_risk_band"""
)


def feature_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` scored payments by ID with their features."""
    return _preview(feature_rows(spark, root, "is_fraud"), n)


FEATURE_PREVIEW_SQL = with_features(
    """SELECT transaction_id, customer_id, amount, transaction_hour, night_transaction_flag,
       foreign_transaction_flag, high_amount_flag, high_risk_customer_flag,
       online_transaction_flag, fraud_risk_score, fraud_risk_band, is_fraud
FROM features ORDER BY transaction_id LIMIT 20"""
)


def flag_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Payments and fraud labels per combination of the five flags."""
    return ops.flag_combinations(feature_rows(spark, root, "is_fraud"))


FLAG_COMBINATIONS_SQL = with_features(
    """SELECT night_transaction_flag::VARCHAR || foreign_transaction_flag::VARCHAR
       || high_amount_flag::VARCHAR || high_risk_customer_flag::VARCHAR
       || online_transaction_flag::VARCHAR AS pattern,
       CAST(min(fraud_risk_score) AS INTEGER) AS fraud_risk_score,
       count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud_labelled,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM features GROUP BY 1"""
)


def flag_label_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of each flag and band cut with the fraud label."""
    return ops.flag_label_confusion(feature_rows(spark, root, "is_fraud"))


FLAG_LABEL_CONFUSION_SQL = with_features(
    """, rules AS (
  SELECT r.rule, r.fired, is_fraud FROM features,
  LATERAL (VALUES
    ('night_transaction_flag', night_transaction_flag = 1),
    ('foreign_transaction_flag', foreign_transaction_flag = 1),
    ('high_amount_flag', high_amount_flag = 1),
    ('high_risk_customer_flag', high_risk_customer_flag = 1),
    ('online_transaction_flag', online_transaction_flag = 1),
    ('band_medium_or_high', fraud_risk_score >= 2),
    ('band_high', fraud_risk_score >= 4)) AS r(rule, fired)
  WHERE is_fraud IS NOT NULL
), counts AS (
  SELECT rule, count(*) FILTER (WHERE fired AND is_fraud) AS true_positive,
         count(*) FILTER (WHERE fired AND NOT is_fraud) AS false_positive,
         count(*) FILTER (WHERE NOT fired AND is_fraud) AS false_negative,
         count(*) FILTER (WHERE NOT fired AND NOT is_fraud) AS true_negative
  FROM rules GROUP BY rule
)
SELECT *, CASE WHEN true_positive + false_positive > 0
               THEN true_positive / (true_positive + false_positive) END AS rule_precision,
          CASE WHEN true_positive + false_negative > 0
               THEN true_positive / (true_positive + false_negative) END AS rule_recall
FROM counts"""
)


def rule_recall_by_fraud_type(spark: SparkSession, root: str) -> DataFrame:
    """How the rule score and bands treat each labelled fraud type."""
    return ops.rule_recall_by_fraud_type(feature_rows(spark, root, "fraud_type"))


RULE_RECALL_BY_FRAUD_TYPE_SQL = with_features(
    """SELECT fraud_type, count(*) AS transactions, avg(fraud_risk_score) AS mean_score,
       count(*) FILTER (WHERE fraud_risk_band = 'LOW') AS low, count(*) FILTER (WHERE fraud_risk_band = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE fraud_risk_band = 'HIGH') AS high,
       count(*) FILTER (WHERE high_amount_flag = 1) AS high_amount_hits,
       count(*) FILTER (WHERE foreign_transaction_flag = 1) AS foreign_hits
FROM features GROUP BY fraud_type"""
)


def daily_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily band counts and fraud labels by the day the payment happened."""
    return ops.daily_band_counts(feature_rows(spark, root, "is_fraud"))


DAILY_BAND_COUNTS_SQL = with_features(
    """SELECT CAST(transaction_ts AS DATE) AS event_date, fraud_risk_band,
       count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud_labelled,
       sum(amount) AS total_amount
FROM features GROUP BY 1, 2"""
)


def fraud_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Volume, money, fraud labels and high-band share per merchant category."""
    return ops.fraud_rate_by_category(feature_rows(spark, root, "merchant_category", "is_fraud"))


FRAUD_RATE_BY_CATEGORY_SQL = with_features(
    """SELECT merchant_category, count(*) AS transactions, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud) AS fraud_labelled, count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate,
       count(*) FILTER (WHERE fraud_risk_band = 'HIGH') AS high_band, avg(fraud_risk_score) AS mean_score
FROM features GROUP BY merchant_category"""
)


def merchant_risk_ranking(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` merchants with the most fraud-labelled payments."""
    shared_dir(spark)
    return ops.merchant_risk_ranking(
        feature_rows(spark, root, "merchant_id", "is_fraud"), read_table(spark, root, "merchant_master"), k
    )


MERCHANT_RISK_RANKING_SQL = with_features(
    """, per_merchant AS (
  SELECT merchant_id, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud_labelled,
         coalesce(sum(CASE WHEN is_fraud THEN amount END), 0.0) AS fraud_amount,
         avg(fraud_risk_score) AS mean_score
  FROM features WHERE merchant_id IS NOT NULL GROUP BY merchant_id
), merchant_order AS (
  SELECT CAST(row_number() OVER (ORDER BY fraud_labelled DESC, transactions DESC, merchant_id)
              AS INTEGER) AS merchant_rank, *
  FROM per_merchant
)
SELECT r.merchant_rank, r.merchant_id, m.merchant_name, r.transactions, r.fraud_labelled,
       r.fraud_amount, r.mean_score
FROM merchant_order r LEFT JOIN merchant_master m USING (merchant_id)
WHERE r.merchant_rank <= 100"""
)


def customer_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """One risk profile per customer over scored payments."""
    return ops.customer_risk_profile(feature_rows(spark, root, "customer_id", "is_fraud"))


CUSTOMER_RISK_PROFILE_SQL = with_features(
    """SELECT customer_id, count(*) AS transactions, sum(amount) AS total_amount,
       max(fraud_risk_score) AS max_score, count(*) FILTER (WHERE fraud_risk_band = 'HIGH') AS high_band,
       CAST(sum(foreign_transaction_flag) AS BIGINT) AS foreign_flags,
       CAST(sum(night_transaction_flag) AS BIGINT) AS night_flags,
       count(*) FILTER (WHERE is_fraud) AS fraud_labelled, min(transaction_ts) AS first_ts,
       max(transaction_ts) AS last_ts
FROM features GROUP BY customer_id"""
)


def top_risky_customers(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` customers with the highest summed risk score."""
    shared_dir(spark)
    return ops.top_risky_customers(
        feature_rows(spark, root, "customer_id"), read_table(spark, root, "customer_master"), k
    )


TOP_RISKY_CUSTOMERS_SQL = with_features(
    """, per_customer AS (
  SELECT customer_id, CAST(sum(fraud_risk_score) AS BIGINT) AS score_sum,
         count(*) AS transactions, count(*) FILTER (WHERE fraud_risk_band = 'HIGH') AS high_band
  FROM features GROUP BY customer_id
), customer_order AS (
  SELECT CAST(row_number() OVER (ORDER BY score_sum DESC, high_band DESC, customer_id)
              AS INTEGER) AS customer_rank, *
  FROM per_customer
)
SELECT r.customer_rank, r.customer_id, r.score_sum, r.transactions, r.high_band,
       c.kyc_status, c.risk_tier
FROM customer_order r LEFT JOIN customer_master c USING (customer_id)
WHERE r.customer_rank <= 50"""
)


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Payments and fraud labels by UTC hour of day."""
    return ops.hourly_volume(feature_rows(spark, root, "is_fraud"))


HOURLY_VOLUME_SQL = with_features(
    """SELECT transaction_hour, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud_labelled,
       CAST(sum(online_transaction_flag) AS BIGINT) AS online, sum(amount) AS total_amount,
       CASE WHEN transaction_hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS night_hour
FROM features GROUP BY transaction_hour"""
)


def device_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Volume, fraud labels and mean score per device type and channel."""
    return ops.device_channel_mix(feature_rows(spark, root, "device_type", "is_fraud"))


DEVICE_CHANNEL_MIX_SQL = with_features(
    """SELECT device_type, is_online, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud) AS fraud_labelled, avg(fraud_risk_score) AS mean_score
FROM features GROUP BY device_type, is_online"""
)


def customer_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and payment day: count, money, largest payment and merchants."""
    return ops.customer_daily_spend(feature_rows(spark, root, "customer_id", "merchant_id", "is_fraud"))


CUSTOMER_DAILY_SPEND_SQL = with_features(
    """SELECT customer_id, CAST(transaction_ts AS DATE) AS event_date, count(*) AS transactions,
       sum(amount) AS total_amount, max(amount) AS max_amount,
       count(DISTINCT merchant_id) AS merchants, count(*) FILTER (WHERE is_fraud) AS fraud_labelled
FROM features GROUP BY 1, 2"""
)


def foreign_country_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Foreign payments per home and payment country."""
    return ops.foreign_country_pairs(feature_rows(spark, root, "is_fraud", "fraud_type", "currency"))


FOREIGN_COUNTRY_PAIRS_SQL = with_features(
    """SELECT registered_country, country_code, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud AND fraud_type = 'GEO_ANOMALY') AS geo_labelled,
       sum(amount) AS total_amount, count(DISTINCT currency) AS currencies
FROM features WHERE foreign_transaction_flag = 1 GROUP BY 1, 2"""
)


def kyc_tier_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Fraud labels and volume per KYC status and master risk tier."""
    return ops.kyc_tier_fraud(feature_rows(spark, root, "customer_id", "is_fraud"), read_table(spark, root, "customer_master"))


KYC_TIER_FRAUD_SQL = with_features(
    """SELECT c.kyc_status, upper(trim(c.risk_tier)) AS risk_tier,
       count(DISTINCT f.customer_id) AS customers, count(*) AS transactions,
       count(*) FILTER (WHERE f.is_fraud) AS fraud_labelled, count(*) FILTER (WHERE f.is_fraud) / count(*) AS fraud_rate,
       count(*) FILTER (WHERE f.fraud_risk_band = 'HIGH') AS high_band
FROM features f JOIN customer_master c ON f.customer_id = c.customer_id GROUP BY 1, 2"""
)


def high_amount_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The high-amount rule back-tested at several thresholds."""
    return ops.high_amount_threshold_sweep(feature_rows(spark, root, "is_fraud", "fraud_type"))


HIGH_AMOUNT_THRESHOLD_SWEEP_SQL = with_features(
    """, cuts AS (SELECT CAST(t AS DOUBLE) AS threshold
  FROM (VALUES (250), (500), (750), (1000), (1500), (2000), (3000), (5000)) v(t)),
counts AS (
  SELECT c.threshold,
         count(*) FILTER (WHERE f.amount > c.threshold) AS flagged,
         count(*) FILTER (WHERE f.amount > c.threshold AND f.is_fraud) AS fraud_caught,
         count(*) FILTER (WHERE f.is_fraud AND f.fraud_type = 'HIGH_VALUE') AS high_value_total,
         count(*) FILTER (WHERE f.amount > c.threshold AND f.is_fraud AND f.fraud_type = 'HIGH_VALUE')
           AS high_value_caught
  FROM cuts c, features f GROUP BY c.threshold
)
SELECT *, CASE WHEN flagged > 0 THEN fraud_caught / flagged END AS flag_precision,
       CASE WHEN high_value_total > 0 THEN high_value_caught / high_value_total END
         AS high_value_recall
FROM counts"""
)


def score_with_master_data(spark: SparkSession, root: str) -> DataFrame:
    """Rescores payments with the customer's master country and tier."""
    return ops.score_with_master_data(
        feature_rows(spark, root, "customer_id"), read_table(spark, root, "customer_master")
    )


SCORE_WITH_MASTER_DATA_SQL = with_features(
    """, rescored AS (
  SELECT f.transaction_id, f.fraud_risk_score, f.fraud_risk_band,
         CASE WHEN f.country_code <> c.registered_country THEN 1 ELSE 0 END AS master_foreign_flag,
         CASE WHEN upper(c.risk_tier) = 'HIGH' THEN 1 ELSE 0 END AS master_high_risk_flag,
         f.night_transaction_flag, f.high_amount_flag, f.online_transaction_flag
  FROM features f LEFT JOIN customer_master c ON f.customer_id = c.customer_id
), master_scored AS (
  SELECT *, CAST(night_transaction_flag + master_foreign_flag + high_amount_flag
                 + master_high_risk_flag + online_transaction_flag AS INTEGER) AS master_score
  FROM rescored
), banded AS (
  SELECT *, CASE WHEN master_score >= 4 THEN 'HIGH' WHEN master_score >= 2 THEN 'MEDIUM'
                 ELSE 'LOW' END AS master_band
  FROM master_scored
)
SELECT transaction_id, fraud_risk_score, master_score, fraud_risk_band, master_band,
       master_foreign_flag, master_high_risk_flag, fraud_risk_band <> master_band AS band_changed
FROM banded"""
)


def customer_amount_thresholds(
    spark: SparkSession, root: str, k: float = 3.0, min_history: int = 5
) -> DataFrame:
    """Per-customer statistical amount thresholds."""
    return ops.customer_amount_thresholds(feature_rows(spark, root, "customer_id"), k, min_history)


CUSTOMER_AMOUNT_THRESHOLDS_SQL = with_features(
    """SELECT customer_id, count(*) AS history, avg(amount) AS mean_amount,
       stddev_samp(amount) AS stddev_amount, avg(amount) + 3 * stddev_samp(amount) AS threshold
FROM features WHERE amount IS NOT NULL AND NOT isnan(amount)
GROUP BY customer_id HAVING count(*) >= 5"""
)


def customer_threshold_flags(
    spark: SparkSession, root: str, k: float = 3.0, min_history: int = 5
) -> DataFrame:
    """Scored payments above their customer's own threshold."""
    shared_dir(spark)
    return ops.customer_threshold_flags(feature_rows(spark, root, "customer_id", "is_fraud"), k, min_history)


CUSTOMER_THRESHOLD_FLAGS_SQL = with_features(
    """, valid AS (SELECT * FROM features WHERE amount IS NOT NULL AND NOT isnan(amount)),
thresholds AS (
  SELECT customer_id, avg(amount) + 3 * stddev_samp(amount) AS threshold
  FROM valid GROUP BY customer_id HAVING count(*) >= 5
)
SELECT v.transaction_id, v.customer_id, v.amount, t.threshold, v.high_amount_flag, v.is_fraud
FROM valid v JOIN thresholds t USING (customer_id) WHERE v.amount > t.threshold"""
)


def amount_profile_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Profile of landed amounts per currency, before any rule uses them."""
    return ops.amount_profile_by_currency(raw_rows(spark, root))


AMOUNT_PROFILE_BY_CURRENCY_SQL = """SELECT currency, count(*) AS landed_rows,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount, count(*) FILTER (WHERE isnan(amount)) AS nan_amount,
       count(*) FILTER (WHERE amount < 0) AS negative, count(*) FILTER (WHERE amount = 0) AS zero,
       count(*) FILTER (WHERE amount >= 1000) AS at_least_1000,
       min(CASE WHEN NOT isnan(amount) THEN amount END) AS min_amount,
       max(CASE WHEN NOT isnan(amount) THEN amount END) AS max_amount
FROM raw_transactions GROUP BY currency"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival date: payments from earlier days and how late they are."""
    return ops.late_arrivals(raw_rows(spark, root))


LATE_ARRIVALS_SQL = with_processed(
    """, dated AS (
  SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))
           AS arrival_date,
         CAST(transaction_ts AS DATE) AS event_date
  FROM parsed
)
SELECT arrival_date, count(*) AS landed_rows, count(*) FILTER (WHERE event_date IS NULL) AS unparseable,
       count(*) FILTER (WHERE event_date < arrival_date) AS late_rows,
       CAST(max(CASE WHEN event_date < arrival_date
                     THEN date_diff('day', event_date, arrival_date) END)
            AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE event_date > arrival_date) AS early_rows
FROM dated GROUP BY arrival_date"""
)


# The day the retention window is measured from, unless one is given.
RETENTION_AS_OF = dt.date(2025, 4, 15)


def raw_retention_window(
    spark: SparkSession, root: str, as_of: dt.date = RETENTION_AS_OF, days: int = 30
) -> DataFrame:
    """Raw rows still inside the retention period on ``as_of``."""
    return ops.raw_retention_window(raw_rows(spark, root), as_of, days)


RAW_RETENTION_WINDOW_SQL = """SELECT * FROM raw_transactions
WHERE make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))
      > DATE '2025-04-15' - INTERVAL 30 DAY"""


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per arrival-date partition in the raw, processed and feature zones."""
    return ops.partition_inventory(raw_rows(spark, root), processed_rows(spark, root, "transaction_ts"))


PARTITION_INVENTORY_SQL = with_processed(
    """, raw_counts AS (SELECT year, month, day, count(*) AS raw_rows
                    FROM raw_transactions GROUP BY ALL),
zone_counts AS (SELECT year, month, day, count(*) AS processed_rows,
                       count(*) FILTER (WHERE transaction_ts IS NOT NULL) AS feature_rows
                FROM processed GROUP BY ALL)
SELECT r.year, r.month, r.day, r.raw_rows, coalesce(z.processed_rows, 0) AS processed_rows,
       coalesce(z.feature_rows, 0) AS feature_rows
FROM raw_counts r LEFT JOIN zone_counts z USING (year, month, day)"""
)
