"""Data-driven alternatives to the unweighted rule score.

``flag_weight_model`` fits a logistic model on the five binary flags. With
binary inputs the data reduce exactly to at most 32 flag patterns with
their row and fraud counts, so Spark aggregates all rows into those counts
and Newton's method runs on the bounded pattern table.

``fraud_classifier`` trains a Spark MLlib logistic regression on payment,
customer, account and merchant features, holding out a keyed share of the
payments for evaluation, and scores the held-out payments.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.hashing import keyed_uniform
from fraudlake.schemas import FLAG_COLUMNS


def flag_pattern_counts(features: DataFrame) -> DataFrame:
    """Rows and fraud labels per combination of the five flags (at most 32 rows)."""
    labelled = features.filter(F.col("is_fraud").isNotNull())
    return labelled.groupBy(*FLAG_COLUMNS).agg(
        F.count("*").alias("n"), F.count_if(F.col("is_fraud")).alias("fraud")
    )


def has_finite_maximum(x: np.ndarray, n: np.ndarray, y: np.ndarray) -> bool:
    """Whether exactly one set of finite weights fits grouped binary data best.

    There is none when the patterns do not tell all weights apart, or when some
    direction only ever raises the fit: it leaves every pattern with both
    labels alone and never moves one with a single label the wrong way. Such
    directions form a pointed cone, so one of them lies on an edge, where all
    but one of its free dimensions are used up by patterns that stay put.
    """
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return False
    mixed = (y > 0) & (y < n)
    directions = np.linalg.svd(x[mixed])[2] if mixed.any() else np.eye(x.shape[1])
    free = directions[np.linalg.matrix_rank(x[mixed]) if mixed.any() else 0 :].T
    if not free.shape[1]:
        return True
    gain = np.where(y[~mixed] > 0, 1.0, -1.0)[:, None] * (x[~mixed] @ free)
    staying = list(combinations(range(len(gain)), free.shape[1] - 1))
    edges = np.linalg.svd(gain[np.array(staying)])[2][:, -1] if free.shape[1] > 1 else np.ones((1, 1))
    moved = edges @ gain.T
    return not ((moved > -1e-9).all(axis=1) | (moved < 1e-9).all(axis=1)).any()


def fit_logistic(x: np.ndarray, n: np.ndarray, y: np.ndarray, max_iter: int = 200, tol: float = 1e-10):
    """Maximum-likelihood logistic weights for grouped binary data.

    ``x`` holds one row per pattern (intercept column first), ``n`` the rows
    and ``y`` the positives of each pattern. Returns (weights, log-likelihood);
    raises ValueError when no finite maximum exists.
    """
    if not has_finite_maximum(x, n, y):
        raise ValueError("the flag weights have no finite maximum")

    def fit(w: np.ndarray) -> float:
        return float(-np.sum(y * np.logaddexp(0.0, -(x @ w)) + (n - y) * np.logaddexp(0.0, x @ w)))

    w = np.zeros(x.shape[1])
    for _ in range(max_iter):
        p, q = (np.exp(-np.logaddexp(0.0, side * (x @ w))) for side in (-1, 1))
        step = np.linalg.solve((x * (n * p * q)[:, None]).T @ x, x.T @ (y * q - (n - y) * p))
        # a full step may jump over the maximum; rounding may hide the last gains
        while fit(w + step) < fit(w) and np.max(np.abs(step)) > tol * (1 + np.max(np.abs(w))):
            step = step / 2
        w = w + step
        if np.max(np.abs(step)) <= tol * (1 + np.max(np.abs(w))):
            return w, fit(w)
    raise ValueError("the flag weights did not converge")


def flag_weight_model(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Logistic weights of the five flags learned from the fraud labels.

    A flag that takes one value on every labelled row is left out. Returns
    one row per term ('intercept' and each kept flag) with its weight and
    the maximum log-likelihood.
    """
    rows = flag_pattern_counts(features).collect()
    if not rows:
        raise ValueError("no labelled rows to learn flag weights from")
    kept = [c for c in FLAG_COLUMNS if len({r[c] for r in rows}) > 1]
    x = np.array([[1.0] + [float(r[c]) for c in kept] for r in rows])
    n = np.array([float(r["n"]) for r in rows])
    y = np.array([float(r["fraud"]) for r in rows])
    w, log_lik = fit_logistic(x, n, y)
    terms = ["intercept"] + kept
    return spark.createDataFrame(
        [(t, float(v), log_lik) for t, v in zip(terms, w)],
        "term string, weight double, log_likelihood double",
    )


def weighted_score(weights: dict[str, float]) -> Column:
    """Fraud probability of a row under learned flag weights."""
    eta = F.lit(weights.get("intercept", 0.0))
    for c in FLAG_COLUMNS:
        if c in weights:
            eta = eta + F.lit(weights[c]) * F.col(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


CLASSIFIER_SEED = 42
HOLDOUT_SHARE = 0.2


def classifier_inputs(
    features: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Scored payments with master-data attributes for the classifier.

    When the payments carry the customer velocity counts
    (``transactions_1h``, ``transactions_24h``), they become inputs too.

    Master tables have unique keys, so the left joins add no rows; AQE
    broadcasts them while they are small and splits skewed payment keys.
    """
    cust = customers.select(
        "customer_id",
        F.col("kyc_status").alias("kyc_status"),
        F.upper(F.trim("risk_tier")).alias("master_risk_tier"),
        F.col("registered_country").alias("master_country"),
    )
    acct = accounts.select(
        "account_id",
        F.col("account_status").alias("account_status"),
        F.col("account_type").alias("account_type"),
        F.col("customer_id").alias("account_owner"),
    )
    merch = merchants.select("merchant_id", F.col("merchant_category").alias("master_category"))
    joined = (
        features.filter(F.col("is_fraud").isNotNull())
        .join(cust, "customer_id", "left")
        .join(acct, "account_id", "left")
        .join(merch, "merchant_id", "left")
    )
    amount = F.when(F.isnan("amount"), None).otherwise(F.col("amount"))
    velocity = [
        F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c)
        if c in joined.columns
        else F.lit(0.0).alias(c)
        for c in ("transactions_1h", "transactions_24h")
    ]
    return joined.select(
        "transaction_id",
        F.col("is_fraud").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FLAG_COLUMNS],
        F.coalesce(F.log1p(F.greatest(amount, F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
        (F.coalesce(amount, F.lit(0.0)) < 0).cast("double").alias("refund"),
        F.coalesce(F.sin(F.col("transaction_hour") * F.lit(2 * math.pi / 24)), F.lit(0.0)).alias("hour_sin"),
        F.coalesce(F.cos(F.col("transaction_hour") * F.lit(2 * math.pi / 24)), F.lit(0.0)).alias("hour_cos"),
        (~F.col("customer_id").eqNullSafe(F.col("account_owner"))).cast("double").alias("owner_mismatch"),
        F.coalesce(F.col("country_code") != F.col("master_country"), F.lit(False))
        .cast("double")
        .alias("foreign_vs_master"),
        F.coalesce("kyc_status", F.lit("UNKNOWN")).alias("kyc_status"),
        F.coalesce("master_risk_tier", F.lit("UNKNOWN")).alias("master_risk_tier"),
        F.coalesce("account_status", F.lit("UNKNOWN")).alias("account_status"),
        F.coalesce("account_type", F.lit("UNKNOWN")).alias("account_type"),
        F.coalesce("master_category", F.lit("UNKNOWN")).alias("master_category"),
        F.coalesce("device_type", F.lit("UNKNOWN")).alias("device_type"),
        *velocity,
    )


_CATEGORICAL = (
    "kyc_status",
    "master_risk_tier",
    "account_status",
    "account_type",
    "master_category",
    "device_type",
)
_NUMERIC = tuple(FLAG_COLUMNS) + (
    "log_amount",
    "refund",
    "hour_sin",
    "hour_cos",
    "owner_mismatch",
    "foreign_vs_master",
    "transactions_1h",
    "transactions_24h",
)


def is_holdout(seed=CLASSIFIER_SEED, share: float = HOLDOUT_SHARE) -> Column:
    """Keyed choice of the held-out payments, stable across reruns and partitionings."""
    return keyed_uniform(seed, "holdout", "transaction_id") < F.lit(share)


def fraud_classifier(
    inputs: DataFrame,
    model_path: str,
    seed=CLASSIFIER_SEED,
    holdout: float = HOLDOUT_SHARE,
    reg: float = 0.01,
) -> DataFrame:
    """Trains on the kept payments, saves the model to ``model_path`` and scores
    the held-out payments with the saved model.

    Returns transaction_id, is_fraud, fraud_probability and predicted_fraud
    for every held-out payment. Scoring with the reloaded model keeps the
    training summary out of the scoring tasks.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    split = inputs.withColumn("_holdout", is_holdout(seed, holdout))
    train = split.filter(~F.col("_holdout"))
    test = split.filter(F.col("_holdout"))
    indexer = StringIndexer(
        inputCols=list(_CATEGORICAL),
        outputCols=[f"{c}_idx" for c in _CATEGORICAL],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in _CATEGORICAL],
        outputCols=[f"{c}_vec" for c in _CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=list(_NUMERIC) + [f"{c}_vec" for c in _CATEGORICAL], outputCol="features"
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=30, tol=1e-6
    )
    fitted = Pipeline(stages=[indexer, encoder, assembler, model]).fit(train)
    fitted.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    return scored.select(
        "transaction_id",
        (F.col("label") == 1.0).alias("is_fraud"),
        vector_to_array("probability")[1].alias("fraud_probability"),
        (F.col("prediction") == 1.0).alias("predicted_fraud"),
    )


# Probability cuts at which the learned weights are back-tested.
WEIGHTED_CUTS = (0.1, 0.25, 0.5, 0.75, 0.9)


def weighted_flag_backtest(
    spark: SparkSession,
    features: DataFrame,
    seed=CLASSIFIER_SEED,
    holdout: float = HOLDOUT_SHARE,
    cuts=WEIGHTED_CUTS,
) -> DataFrame:
    """Learned flag weights against the unweighted bands, on held-out payments.

    Weights are fitted on the kept payments (keyed split, as for the
    classifier); the held-out payments are then scored both ways and each
    rule (the two band cuts, and the weighted probability at each cut)
    gets its confusion counts, precision and recall in one pass.
    """
    labelled = features.filter(F.col("is_fraud").isNotNull())
    held = is_holdout(seed, holdout)
    weights = {
        r["term"]: r["weight"]
        for r in flag_weight_model(spark, labelled.filter(~held)).collect()
    }
    test = labelled.filter(held).withColumn("p", weighted_score(weights))
    rules = [
        ("band_medium_or_high", F.col("fraud_risk_score") >= 2),
        ("band_high", F.col("fraud_risk_score") >= 4),
    ] + [(f"weighted_p_{c:g}", F.col("p") >= F.lit(c)) for c in cuts]
    fraud = F.col("is_fraud")
    aggs = []
    for i, (_, fired) in enumerate(rules):
        aggs += [
            F.count_if(fired & fraud).alias(f"tp{i}"),
            F.count_if(fired & ~fraud).alias(f"fp{i}"),
            F.count_if(~fired & fraud).alias(f"fn{i}"),
            F.count_if(~fired & ~fraud).alias(f"tn{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"tp{i}").alias("true_positive"),
                F.col(f"fp{i}").alias("false_positive"),
                F.col(f"fn{i}").alias("false_negative"),
                F.col(f"tn{i}").alias("true_negative"),
            )
            for i, (name, _) in enumerate(rules)
        ]
    )
    tp, fp, fn = F.col("true_positive"), F.col("false_positive"), F.col("false_negative")
    return test.agg(*aggs).select(F.inline(rows)).select(
        "*",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("rule_precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("rule_recall"),
    )
