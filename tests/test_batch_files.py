"""Batch files whose arrays hold more than payments never pass the validator."""

from fraudlake.operators.quality import validate_json_batches
from fraudlake.sources.tables import read_table

PAYMENT = '{"transaction_id": "T", "customer_id": "nobody", "account_id": "x", "merchant_id": "x"}'  # made up
BODIES = {
    f"[{PAYMENT}]": ("FAIL", 1),
    f"[{PAYMENT}, 2]": ("ERROR", 0),
    f'[{PAYMENT}, "{{"]': ("ERROR", 0),
    f"[null, {PAYMENT}]": ("ERROR", 0),
    f'[{PAYMENT}],"end"]': ("ERROR", 0),
    " [ ]\n": ("PASS", 0),
    "": ("ERROR", 0),
}


def test_no_payment_is_passed_over(spark, sf0001):
    rows = [(i, f"f{i}", body) for i, body in enumerate(BODIES)]
    masters = (read_table(spark, sf0001, f"{name}_master") for name in ("customer", "account", "merchant"))
    batches = spark.createDataFrame(rows, "batch_id long, file_name string, body string")
    found = {r["batch_id"]: (r["status"], r["total_rows"]) for r in validate_json_batches(batches, *masters).collect()}
    assert found == dict(enumerate(BODIES.values()))
