"""Approximate reports stay within their stated error of the exact answer;
the flag-weight fit is the maximum-likelihood one; the classifier beats
chance on held-out payments."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlake.operators import approx
from fraudlake.operators.models import fit_logistic, flag_weight_model, has_finite_maximum
from fraudlake.plans import backtest, detection
from fraudlake.plans.zones import feature_rows, raw_rows
from fraudlake.schemas import FLAG_COLUMNS
from fraudlake.functions.timestamps import utc_date


def test_distinct_id_estimate(spark, sf001):
    raw = raw_rows(spark, sf001)
    got = approx.approx_distinct_transaction_ids(raw).first()
    exact = raw.select("transaction_id").distinct().count()
    assert got["total_rows"] == raw.count()
    assert abs(got["distinct_ids_estimate"] - exact) <= 0.02 * exact
    assert got["duplicate_estimate"] == got["total_rows"] - got["distinct_ids_estimate"]


def test_distinct_customers_by_day(spark, sf001):
    features = feature_rows(spark, sf001)
    got = {r["event_date"]: r for r in approx.approx_distinct_customers_by_day(features).collect()}
    exact = (
        features.groupBy(utc_date("transaction_ts").alias("d"))
        .agg(F.count("*").alias("n"), F.countDistinct("customer_id").alias("c"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r["d"]]["transactions"] == r["n"]
        assert abs(got[r["d"]]["distinct_customers"] - r["c"]) <= 0.05 * r["c"]


def test_amount_quantiles_within_rank_error(spark, odd):
    features = feature_rows(spark, odd)
    got = {r["merchant_category"]: r for r in approx.approx_amount_quantiles_by_category(features).collect()}
    valid = features.filter(F.col("amount").isNotNull() & ~F.isnan("amount"))
    groups = {}
    for r in valid.select("merchant_category", "amount").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(groups) == set(got)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            window = values[max(0, target - 1 - slack) : min(n, target + slack)]
            assert got[cat][col] in window


def test_top_merchants_include_the_marketplace(spark, sf001):
    top = {r["merchant_id"]: r for r in backtest.approx_top_merchants(spark, sf001).collect()}
    assert "MERCH-00000001" in top
    assert 0.05 < top["MERCH-00000001"]["share"] < 0.2


def test_flag_weights_are_the_maximum(spark, sf001):
    features = feature_rows(spark, sf001)
    weights = {r["term"]: r for r in flag_weight_model(spark, features).collect()}
    rows = features.filter(F.col("is_fraud").isNotNull()).select(*FLAG_COLUMNS, "is_fraud").collect()
    kept = [c for c in FLAG_COLUMNS if c in weights]
    x = np.array([[1.0] + [float(r[c]) for c in kept] for r in rows])
    y = np.array([1.0 if r["is_fraud"] else 0.0 for r in rows])
    w = np.array([weights["intercept"]["weight"]] + [weights[c]["weight"] for c in kept])
    p = 1 / (1 + np.exp(-(x @ w)))
    # the gradient of the row-level log-likelihood vanishes at the fitted weights
    assert np.max(np.abs(x.T @ (y - p))) < 1e-4 * len(rows)
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    assert ll == pytest.approx(weights["intercept"]["log_likelihood"], rel=1e-9)


def test_separable_labels_have_no_maximum():
    # made-up pattern counts in which the flag separates the labels perfectly
    x = np.array([[1.0, 0.0], [1.0, 1.0]])
    with pytest.raises(ValueError):
        fit_logistic(x, np.array([50.0, 50.0]), np.array([0.0, 50.0]))


def test_large_finite_weights_fit():
    # made-up pattern counts: one fraud among very many payments without the flag
    x, n, y = np.array([[1.0, 0.0], [1.0, 1.0]]), np.array([1e15, 10.0]), np.array([1.0, 9.0])
    weights, _ = fit_logistic(x, n, y)
    assert weights == pytest.approx([-math.log(1e15 - 1), math.log(9) + math.log(1e15 - 1)], rel=1e-6)


def test_finite_maximum_is_told_from_the_counts():
    patterns = np.array([[1.0, *map(float, f"{i:05b}")] for i in range(32)])
    draw = np.random.default_rng(3)
    finite = 0
    for _ in range(60):
        x = patterns[draw.choice(32, 9, replace=False)][:, :4]
        n = np.full(9, 4.0)
        y = draw.choice([0.0, 2.0, 4.0], 9, p=[0.45, 0.1, 0.45])
        if np.linalg.matrix_rank(x) < 4:
            continue
        # plain gradient ascent keeps growing exactly when no finite maximum exists
        w, sizes = np.zeros(4), []
        for step in range(40_000):
            w = w + 0.05 * x.T @ (y - n / (1 + np.exp(-(x @ w))))
            if step in (19_999, 39_999):
                sizes.append(np.abs(w).max())
        assert has_finite_maximum(x, n, y) == (sizes[1] - sizes[0] < 1e-3)
        finite += sizes[1] - sizes[0] < 1e-3
    assert 5 < finite < 55


def test_classifier_beats_chance_on_held_out_rows(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = detection.fraud_classifier(spark, sf001)
    labelled = scored.withColumn("label", F.col("is_fraud").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability").evaluate(labelled)
    assert auc > 0.75


def test_weighted_backtest_covers_every_held_out_row(spark, sf001):
    from fraudlake.operators.models import is_holdout

    rows = {r["rule"]: r for r in detection.weighted_flag_backtest(spark, sf001).collect()}
    held = feature_rows(spark, sf001).filter(F.col("is_fraud").isNotNull() & is_holdout()).count()
    assert {"band_medium_or_high", "band_high", "weighted_p_0.5"} <= set(rows)
    for r in rows.values():
        total = r["true_positive"] + r["false_positive"] + r["false_negative"] + r["true_negative"]
        assert total == held
    # the learned weights separate fraud at least as well as the HIGH band at the middle cut
    assert rows["weighted_p_0.5"]["true_positive"] >= rows["band_high"]["true_positive"]
