"""CSV export round trips odd text; batch files that do not parse are kept as
ERROR rows; the physical plans avoid Python UDFs, cartesian products and
needless shuffles, and push filters and column pruning into the scan."""

import json

from pyspark.sql import functions as F

from fraudlake.operators.features import score_transactions
from fraudlake.operators.quality import validate_json_batches
from fraudlake.plans import exports, reports
from fraudlake.plans.zones import feature_rows, processed_rows
from fraudlake.schemas import ACCOUNT_MASTER, CUSTOMER_MASTER, MERCHANT_MASTER, PROCESSED
from fraudlake.sources.files import scan_csv, sink_csv
from fraudlake.sources.tables import read_table


def test_csv_round_trip_of_odd_text(spark, scratch):
    # made-up names for the test: commas, doubled quotes, line breaks, spaces, non-Latin letters
    rows = [
        ("CUST-1", 'Smith, "Jo"', None, "US", "HIGH ", "VERIFIED", None),
        ("CUST-2", "  padded  ", "", "GB", "high", "REVIEW", None),
        ("CUST-3", "line\nbreak", "a@b.c", "IN", "LOW", "PENDING", None),
        ("CUST-4", "Zoë Ångström 山田", "x@y.z", "FR", "MEDIUM", "VERIFIED", None),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_MASTER)
    path = f"{scratch}/customers"
    assert sink_csv(df, path)
    back = sorted(map(tuple, scan_csv(spark, path, CUSTOMER_MASTER).collect()))
    assert back == sorted(rows)
    assert not sink_csv(df.limit(0), f"{scratch}/empty")


def test_export_master_csv_reads_back_every_row(spark, odd):
    out = exports.export_master_csv(spark, odd)
    sources = {
        "customer_master": read_table(spark, odd, "customer_master"),
        "account_master": read_table(spark, odd, "account_master"),
        "merchant_master": read_table(spark, odd, "merchant_master"),
    }
    for name, df in sources.items():
        want = {r["k"]: r["j"] for r in exports.row_json(df).select(F.col(df.columns[0]).alias("k"), F.col("row_json").alias("j")).collect()}
        got = {r["source_key"]: r["row_json"] for r in out.filter(F.col("source_table") == name).collect()}
        assert got == want
        sample = json.loads(next(iter(got.values())))
        assert list(sample) == df.columns


def test_unparseable_batches_are_error_rows(spark, sf001):
    masters = [read_table(spark, sf001, t) for t in ("customer_master", "account_master", "merchant_master")]
    # made-up batch files: valid, cut in half, empty array, an object instead of an array
    good = '[{"transaction_id": "t1", "customer_id": "nobody", "is_fraud": false}]'
    batches = spark.createDataFrame(
        [(1, "a.json", good), (2, "b.json", good[:20]), (3, "c.json", "[]"), (4, "d.json", '{"x": 1}')],
        "batch_id long, file_name string, body string",
    )
    rows = {r["batch_id"]: r for r in validate_json_batches(batches, *masters).collect()}
    assert rows[1]["parsed"] and rows[1]["total_rows"] == 1 and rows[1]["status"] == "FAIL"
    assert rows[1]["orphan_customer_ids"] == 1
    assert not rows[2]["parsed"] and rows[2]["status"] == "ERROR" and rows[2]["total_rows"] == 0
    assert rows[3]["parsed"] and rows[3]["status"] == "PASS"
    assert not rows[4]["parsed"] and rows[4]["status"] == "ERROR"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_or_cartesian_work(spark, sf001):
    for fn in (reports.risk_band_summary, reports.merchant_risk_ranking, reports.kyc_tier_fraud):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scoring_adds_no_shuffle(spark, scratch):
    df = spark.createDataFrame([], PROCESSED)
    df.write.parquet(f"{scratch}/processed")
    scored = score_transactions(spark.read.schema(PROCESSED).parquet(f"{scratch}/processed"))
    assert "Exchange" not in _plan(scored)


def test_report_scan_is_pruned(spark, sf001):
    plan = _plan(reports.amount_profile_by_currency(spark, sf001))
    assert "ReadSchema: struct<amount:double,currency:string>" in plan or (
        "struct<amount:double,currency:string>" in plan
    )
    dedup = _plan(processed_rows(spark, sf001))
    assert "IsNotNull(transaction_id)" in dedup
