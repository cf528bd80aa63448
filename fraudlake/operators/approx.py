"""Approximate aggregates for reports at cluster scale.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna sketch; both merge partial sketches across tasks, so their
memory stays fixed however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.timestamps import utc_date

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_IDS_RSD = 0.007
DISTINCT_CUSTOMERS_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_transaction_ids(raw: DataFrame, rsd: float = DISTINCT_IDS_RSD) -> DataFrame:
    """Rows, an estimate of distinct IDs (null counted as one value) and the implied duplicates."""
    totals = raw.agg(
        F.count("*").alias("total_rows"),
        F.approx_count_distinct("transaction_id", rsd).alias("ids"),
        F.max(F.col("transaction_id").isNull().cast("int")).alias("has_null"),
    )
    estimate = (F.col("ids") + F.coalesce(F.col("has_null"), F.lit(0))).cast("double")
    return totals.select(
        "total_rows",
        estimate.alias("distinct_ids_estimate"),
        (F.col("total_rows") - estimate).alias("duplicate_estimate"),
    )


def approx_distinct_customers_by_day(
    features: DataFrame, rsd: float = DISTINCT_CUSTOMERS_RSD
) -> DataFrame:
    """Per payment day (UTC): rows and an estimate of the distinct customers."""
    return features.groupBy(utc_date("transaction_ts").alias("event_date")).agg(
        F.count("*").alias("transactions"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"),
    )


def approx_amount_quantiles_by_category(
    features: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per merchant category."""
    valid = features.filter(F.col("amount").isNotNull() & ~F.isnan("amount"))
    quantiles = F.percentile_approx("amount", list(QUANTILES), accuracy)
    return (
        valid.groupBy("merchant_category")
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
        .select(
            "merchant_category",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_merchants(features: DataFrame, support: float = 0.01) -> DataFrame:
    """Merchants taking at least ``support`` of all rows, with their counts and shares.

    Counting is exact and partial: each task counts its own rows per
    merchant before the shuffle, so the marketplace merchant that takes a
    tenth of the traffic moves one row per task. The per-merchant counts
    (one row per merchant) are checkpointed to the shared folder, and the
    total is a scalar subquery over them, so the payments are read once and
    nothing is joined. Requires ``spark.checkpoint.dir``.
    """
    per_merchant = features.groupBy("merchant_id").agg(F.count("*").alias("n")).checkpoint()
    total = per_merchant.agg(F.sum("n")).scalar()
    return per_merchant.filter(
        F.col("merchant_id").isNotNull() & (F.col("n") >= F.lit(support) * total)
    ).select(
        "merchant_id",
        F.col("n").cast("double").alias("estimated_transactions"),
        (F.col("n") / total).alias("share"),
    )
