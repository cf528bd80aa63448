"""Approximate reports and back-testing with injected, labelled anomalies.

Each function takes ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from fraudlake.operators import approx
from fraudlake.operators.features import score_transactions
from fraudlake.operators.inject import inject_fraud, inject_targeted
from fraudlake.operators.inject import labelled_backtest_sample as _sample
from fraudlake.plans.zones import FLAG_INPUTS, feature_rows, processed_rows, raw_rows, with_features
from fraudlake.schemas import TRANSACTION, TRANSACTION_FIELDS
from fraudlake.session import run_dir, shared_dir
from fraudlake.sources.files import TIMESTAMP_FORMAT, sink_json

DEFAULT_SEED = 42


def approx_distinct_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct transaction IDs of the landed data."""
    return approx.approx_distinct_transaction_ids(raw_rows(spark, root))


def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying customers per payment day."""
    return approx.approx_distinct_customers_by_day(feature_rows(spark, root, "customer_id"))


def approx_amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per merchant category."""
    return approx.approx_amount_quantiles_by_category(feature_rows(spark, root, "merchant_category"))


def approx_top_merchants(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Merchants taking at least 1% of scored payments."""
    shared_dir(spark)
    return approx.approx_top_merchants(feature_rows(spark, root, "merchant_id"), support)


# Exact counterpart of the top-merchant report: every merchant at or above the support.
APPROX_TOP_MERCHANTS_SQL = with_features(
    """, per_merchant AS (SELECT merchant_id, count(*) AS n FROM features GROUP BY merchant_id)
SELECT merchant_id, CAST(n AS DOUBLE) AS estimated_transactions,
       n / (SELECT sum(n) FROM per_merchant) AS share
FROM per_merchant
WHERE merchant_id IS NOT NULL AND n >= 0.01 * (SELECT sum(n) FROM per_merchant)"""
)


def default_target() -> Column:
    """Normal online payments: the rows a geographic anomaly is injected into by default."""
    return (F.col("is_fraud") == F.lit(False)) & F.col("is_online")


def inject_targeted_anomalies(
    spark: SparkSession,
    root: str,
    fraud_type: str = "GEO_ANOMALY",
    where: Column | None = None,
    seed=DEFAULT_SEED,
) -> DataFrame:
    """Clean payments with the chosen rows turned into labelled ``fraud_type`` cases."""
    condition = default_target() if where is None else where
    return inject_targeted(processed_rows(spark, root), fraud_type, condition, seed)


# The exported back-test rows: the sixteen payment fields, the time parsed.
SAMPLE_SCHEMA = StructType(
    [
        StructField(f.name, TimestampType(), True) if f.name == "transaction_ts" else f
        for f in TRANSACTION.fields
    ]
)


def labelled_backtest_sample(
    spark: SparkSession,
    root: str,
    seed=DEFAULT_SEED,
    probability: float = 0.10,
    burst_count: int = 5,
    burst_share: float = 0.05,
) -> DataFrame:
    """Builds the labelled back-test set, exports it as JSON lines and reads it back."""
    sample = _sample(processed_rows(spark, root), seed, probability, burst_count, burst_share)
    target = run_dir(spark, "backtest_sample")
    sink_json(sample.select(*TRANSACTION_FIELDS), target)
    return (
        spark.read.schema(SAMPLE_SCHEMA)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(target)
    )


def backtest_injected_detection(
    spark: SparkSession, root: str, seed=DEFAULT_SEED, probability: float = 0.10
) -> DataFrame:
    """How the rules score each injected fraud type, beside the untouched rows."""
    payments = processed_rows(spark, root, *FLAG_INPUTS, "is_fraud", "fraud_type", "currency")
    base = payments.filter(F.col("is_fraud") == F.lit(False))
    injected = inject_fraud(base, seed, probability, track="injected_type")
    scored = score_transactions(injected).withColumn(
        "injected_type", F.coalesce("injected_type", F.lit("NONE"))
    )
    band = F.col("fraud_risk_band")
    kind = F.col("fraud_type")
    hits = (
        F.when(kind == "HIGH_VALUE", F.col("high_amount_flag"))
        .when(kind == "GEO_ANOMALY", F.col("foreign_transaction_flag"))
    )
    return (
        scored.withColumn("fraud_type", F.col("injected_type"))
        .groupBy("fraud_type")
        .agg(
            F.count("*").alias("transactions"),
            F.avg("fraud_risk_score").alias("mean_score"),
            F.count_if(band == "LOW").alias("low"),
            F.count_if(band == "MEDIUM").alias("medium"),
            F.count_if(band == "HIGH").alias("high"),
            F.sum(hits).cast("long").alias("rule_hits"),
        )
    )
