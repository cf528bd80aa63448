"""Statistical laws of the labelled back-test set and of the injected-detection
report: shares of each injected kind stay near their target probabilities,
and the rules miss injected rows only where the data makes a hit impossible."""

from pyspark.sql import functions as F

from fraudlake.operators.inject import inject_fraud, labelled_backtest_sample
from fraudlake.plans import backtest
from fraudlake.plans.zones import processed_rows

KINDS = ("HIGH_VALUE", "GEO_ANOMALY", "VELOCITY")


def canon(rows):
    """Rows as sortable tuples with NaN made comparable."""
    return sorted((tuple("NaN" if v != v else v for v in r) for r in rows), key=str)


def test_sample_shares_within_bounds(spark, sf01):
    # sf0.1 gives about 90,000 normal rows, so the bounds sit several standard
    # deviations away from the expected shares.
    base = processed_rows(spark, sf01).filter(~F.col("is_fraud"))
    sample = labelled_backtest_sample(processed_rows(spark, sf01), 5)
    base_rows = base.count()
    bursts = sample.join(base.select("transaction_id"), "transaction_id", "left_anti")
    rest = sample.join(base.select("transaction_id"), "transaction_id", "left_semi")
    burst_rows = bursts.count()
    assert bursts.filter(F.col("fraud_type") != "VELOCITY").count() == 0
    assert burst_rows % 5 == 0
    assert abs(burst_rows / base_rows - 5 * 0.05) <= 0.01

    counts = {r["fraud_type"]: r["count"] for r in rest.groupBy("fraud_type").count().collect()}
    rest_rows = sum(counts.values())
    assert rest_rows + burst_rows // 5 == base_rows
    injected = sum(counts.get(k, 0) for k in KINDS)
    assert abs(injected / rest_rows - 0.10) <= 0.01
    for kind in KINDS:
        assert abs(counts[kind] / injected - 1 / 3) <= 0.02


def test_sample_same_seed_same_rows(spark, sf0001):
    a = backtest.labelled_backtest_sample(spark, sf0001, seed=9)
    b = backtest.labelled_backtest_sample(spark, sf0001, seed=9)
    cols = ["transaction_id", "amount", "country_code", "currency", "fraud_type", "is_fraud"]
    assert canon(a.select(cols).collect()) == canon(b.select(cols).collect())


def test_detection_laws(spark, sf001):
    seed = 21
    rows = {
        r["fraud_type"]: r
        for r in backtest.backtest_injected_detection(spark, sf001, seed=seed).collect()
    }
    assert set(rows) == {*KINDS, "NONE"}
    total = sum(r["transactions"] for r in rows.values())
    for kind in KINDS:
        assert abs(rows[kind]["transactions"] / total - 0.10 / 3) <= 0.01
        r = rows[kind]
        assert r["low"] + r["medium"] + r["high"] == r["transactions"]
    assert rows["VELOCITY"]["rule_hits"] is None and rows["NONE"]["rule_hits"] is None

    # Rows the rules cannot catch: a null registered country compares as unknown,
    # and the high-amount rule starts above 1000.00.
    base = processed_rows(spark, sf001).filter(F.col("is_fraud") == F.lit(False))
    injected = inject_fraud(base, seed, 0.10, track="kind").filter(
        F.col("transaction_ts").isNotNull()
    )
    no_home = injected.filter(
        (F.col("kind") == "GEO_ANOMALY") & F.col("registered_country").isNull()
    ).count()
    at_floor = injected.filter((F.col("kind") == "HIGH_VALUE") & (F.col("amount") == 1000.0)).count()
    geo, high = rows["GEO_ANOMALY"], rows["HIGH_VALUE"]
    assert geo["transactions"] - geo["rule_hits"] == no_home
    assert high["transactions"] - high["rule_hits"] == at_floor
