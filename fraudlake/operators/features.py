"""Fraud features of the feature zone: hour, five rule flags, score and band.

Every feature is row-local, so scoring adds projections only and never a
shuffle; the same functions score batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.timestamps import utc_hour
from fraudlake.operators.clean import drop_unscorable
from fraudlake.schemas import FEATURE_COLUMNS, FLAG_COLUMNS

HIGH_AMOUNT_THRESHOLD = 1000
NIGHT_START_HOUR = 0
NIGHT_END_HOUR = 5
MEDIUM_BAND_SCORE = 2
HIGH_BAND_SCORE = 4


def _flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or null."""
    return F.when(cond, 1).otherwise(0)


def transaction_hour(df: DataFrame) -> DataFrame:
    """Hour 0-23 of ``transaction_ts`` in UTC."""
    return df.withColumn("transaction_hour", utc_hour("transaction_ts"))


def night_transaction_flag(
    df: DataFrame, start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR
) -> DataFrame:
    """1 from ``start``:00 through ``end``:59:59.999999 UTC."""
    return df.withColumn(
        "night_transaction_flag", _flag(F.col("transaction_hour").between(start, end))
    )


def foreign_transaction_flag(df: DataFrame) -> DataFrame:
    """1 when both countries are known and differ exactly ('us' differs from 'US')."""
    return df.withColumn(
        "foreign_transaction_flag", _flag(F.col("country_code") != F.col("registered_country"))
    )


def high_amount_flag(df: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD) -> DataFrame:
    """1 when the amount is strictly above ``threshold``; NaN counts as above."""
    return df.withColumn("high_amount_flag", _flag(F.col("amount") > F.lit(threshold)))


def high_risk_customer_flag(df: DataFrame) -> DataFrame:
    """1 when the copied risk tier upper-cased is exactly 'HIGH' (no trimming)."""
    return df.withColumn(
        "high_risk_customer_flag", _flag(F.upper(F.col("customer_risk_tier")) == F.lit("HIGH"))
    )


def online_transaction_flag(df: DataFrame) -> DataFrame:
    """1 when ``is_online`` is true."""
    return df.withColumn("online_transaction_flag", _flag(F.col("is_online")))


def fraud_risk_score(df: DataFrame) -> DataFrame:
    """Unweighted sum of the five flags, 0-5."""
    total = F.lit(0)
    for c in FLAG_COLUMNS:
        total = total + F.col(c)
    return df.withColumn("fraud_risk_score", total.cast("int"))


def band_of(score, medium: int = MEDIUM_BAND_SCORE, high: int = HIGH_BAND_SCORE) -> Column:
    """LOW below ``medium``, MEDIUM below ``high``, HIGH from ``high`` on."""
    score = F.col(score) if isinstance(score, str) else score
    return (
        F.when(score >= high, F.lit("HIGH"))
        .when(score >= medium, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def fraud_risk_band(
    df: DataFrame, medium: int = MEDIUM_BAND_SCORE, high: int = HIGH_BAND_SCORE
) -> DataFrame:
    """Risk band of ``fraud_risk_score``: 0-1 LOW, 2-3 MEDIUM, 4-5 HIGH."""
    return df.withColumn("fraud_risk_band", band_of("fraud_risk_score", medium, high))


def add_features(df: DataFrame) -> DataFrame:
    """Appends the eight feature columns, in feature-zone order."""
    return (
        df.transform(transaction_hour)
        .transform(night_transaction_flag)
        .transform(foreign_transaction_flag)
        .transform(high_amount_flag)
        .transform(high_risk_customer_flag)
        .transform(online_transaction_flag)
        .transform(fraud_risk_score)
        .transform(fraud_risk_band)
    )


def score_transactions(processed: DataFrame) -> DataFrame:
    """The feature zone's rows: drop unscorable rows, then add the features."""
    return processed.transform(drop_unscorable).transform(add_features)


# Columns of the quick look after the feature job.
PREVIEW_COLUMNS = ("transaction_id", "customer_id", "amount") + FEATURE_COLUMNS + ("is_fraud",)


def feature_preview(features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` scored rows with the smallest IDs (code-point order), 12 columns.

    Planned as a top-k: each task keeps its own ``n`` smallest before the merge.
    """
    return features.select(*PREVIEW_COLUMNS).orderBy("transaction_id").limit(n)
