"""Fraud detection beyond the fixed rules: velocity bursts, learned flag
weights and a trained classifier. Each function takes ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.operators import history, models, networks
from fraudlake.operators.bursts import customer_velocity_features as _velocity
from fraudlake.operators.bursts import velocity_bursts as _bursts
from fraudlake.plans.zones import feature_rows, processed_rows, with_features
from fraudlake.session import run_dir, shared_dir
from fraudlake.sources.tables import read_table


def velocity_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of five or more payments by one customer, each within a second of the last."""
    return _bursts(feature_rows(spark, root, "customer_id", "merchant_id", "fraud_type"))


VELOCITY_BURSTS_SQL = with_features(
    """, gaps AS (
  SELECT *, CASE WHEN transaction_ts - lag(transaction_ts) OVER w <= INTERVAL 1 SECOND
                 THEN 0 ELSE 1 END AS starts_burst
  FROM features WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_ts)
), numbered AS (
  SELECT *, sum(starts_burst) OVER (PARTITION BY customer_id ORDER BY transaction_ts, starts_burst DESC
                                    ROWS UNBOUNDED PRECEDING) AS burst
  FROM gaps
)
SELECT customer_id, min(transaction_ts) AS start_ts, max(transaction_ts) AS end_ts,
       count(*) AS transactions, count(DISTINCT merchant_id) AS merchants,
       sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud AND fraud_type = 'VELOCITY') AS velocity_labelled
FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 5"""
)


def flag_weight_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic weights of the five risk flags learned from the fraud labels."""
    return models.flag_weight_model(spark, feature_rows(spark, root, "is_fraud"))


def fraud_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Trains a fraud model on payment and master-data features; scores held-out payments.

    The model inputs are checkpointed to the shared folder first: training
    passes over them many times, and without the cut each pass would rerun
    the cleaning and the joins.
    """
    base = run_dir(spark, "fraud_classifier")
    scored = feature_rows(spark, root, "merchant_id", "merchant_category", "account_id", "currency", "device_type", "is_fraud")
    with_velocity = _velocity(scored, carry=scored.columns)
    inputs = models.classifier_inputs(
        with_velocity,
        read_table(spark, root, "customer_master"),
        read_table(spark, root, "account_master"),
        read_table(spark, root, "merchant_master"),
    ).checkpoint(eager=True)
    return models.fraud_classifier(inputs, f"{base}/model")


def weighted_flag_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Learned flag weights against the unweighted bands, on held-out payments."""
    return models.weighted_flag_backtest(spark, feature_rows(spark, root, "is_fraud"))


def customer_velocity_features(spark: SparkSession, root: str) -> DataFrame:
    """Per scored payment: the customer's payments and money in the preceding hour and day."""
    return _velocity(feature_rows(spark, root, "customer_id"))


CUSTOMER_VELOCITY_FEATURES_SQL = with_features(
    """SELECT transaction_id, customer_id, transaction_ts,
  count(*) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS transactions_1h,
  sum(amount) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS amount_1h,
  count(*) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS transactions_24h,
  sum(amount) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS amount_24h
FROM features"""
)


def payment_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Per scored payment: time since the customer's last one, usual amount, new merchant, country or device."""
    return history.payment_history_features(feature_rows(spark, root, "customer_id", *history.NEW_VALUES))


PAYMENT_HISTORY_FEATURES_SQL = with_features(
    """, timed AS (SELECT *, epoch_us(transaction_ts) AS us, CASE WHEN NOT isnan(amount) THEN amount END AS paid FROM features)
SELECT transaction_id, customer_id, count(*) OVER past AS previous_payments,
       (us - max(us) OVER past) / 1000000 AS seconds_since_previous, avg(paid) OVER past AS previous_mean_amount,
       CASE WHEN merchant_id IS NOT NULL
            THEN us = min(us) OVER (PARTITION BY customer_id, merchant_id) END AS new_merchant,
       CASE WHEN country_code IS NOT NULL
            THEN us = min(us) OVER (PARTITION BY customer_id, country_code) END AS new_country,
       CASE WHEN device_fingerprint IS NOT NULL
            THEN us = min(us) OVER (PARTITION BY customer_id, device_fingerprint) END AS new_device
FROM timed WINDOW past AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
)


def compromised_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants whose customers suffer fraud elsewhere within a week of first paying there."""
    shared_dir(spark)
    return networks.compromised_merchants(feature_rows(spark, root, "customer_id", "merchant_id", "is_fraud"))


COMPROMISED_MERCHANTS_SQL = with_features(
    """, exposed AS (
  SELECT customer_id, merchant_id, min(transaction_ts) AS since
  FROM features WHERE customer_id <> '' AND merchant_id <> '' AND is_fraud IS NOT TRUE
  GROUP BY ALL
), judged AS (
  SELECT merchant_id, EXISTS (
    SELECT 1 FROM features f
    WHERE f.customer_id = e.customer_id AND f.is_fraud AND f.merchant_id IS DISTINCT FROM e.merchant_id
      AND f.transaction_ts > e.since AND f.transaction_ts <= e.since + INTERVAL 168 HOUR) AS victim
  FROM exposed e
), counts AS (
  SELECT merchant_id, count(*) AS exposed_customers, count(*) FILTER (WHERE victim) AS victims
  FROM judged GROUP BY merchant_id
)
SELECT *, victims / exposed_customers AS victim_share,
       victims / exposed_customers / nullif(sum(victims) OVER () / sum(exposed_customers) OVER (), 0) AS lift
FROM counts"""
)


def linked_customer_rings(spark: SparkSession, root: str) -> DataFrame:
    """Customers connected, directly or through others, by payments from the same accounts or devices."""
    shared_dir(spark)
    return networks.linked_customer_rings(processed_rows(spark, root))
