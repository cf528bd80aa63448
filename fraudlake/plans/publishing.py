"""A quality gate for labelled batch files: files that pass the validator are published, others held back whole.

The published zone has two tables. ``payments`` takes the payments of files
that passed, ``files`` the verdict on each file, written last. A payment
counts once its file is recorded with PASS, so a file becomes visible whole.
After a stop between the two writes the next run adds the file's payments
again; reading keeps one copy of each payment, so nothing shows twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudlake.operators.clean import drop_incomplete, parse_timestamp
from fraudlake.operators.quality import parse_batch_body, validate_json_batches
from fraudlake.plans.exports import VALIDATE_JSON_BATCHES_SQL
from fraudlake.plans.zones import PARSED_TS_SQL
from fraudlake.schemas import TRANSACTION, TRANSACTION_FIELDS
from fraudlake.session import run_dir
from fraudlake.sources.tables import read_table

FILES = "batch_id long, file_name string, status string"
PAYMENTS = StructType([*TRANSACTION.fields, StructField("batch_id", LongType())])
PASSED = "PASS"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table of the zone; no rows before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_batches(
    batches: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame, zone: str
) -> None:
    """Validate the files that are not published yet and publish those that pass.

    Held files are recorded with their status. They are judged again when they
    come again, for instance after a missing customer was added.
    """
    spark = batches.sparkSession
    recorded = _read(spark, f"{zone}/files", FILES)
    waiting = batches.join(recorded.where(F.col("status") == PASSED), "batch_id", "left_anti")
    verdicts = validate_json_batches(waiting, customers, accounts, merchants)
    verdicts = verdicts.select("batch_id", "file_name", "status").checkpoint()
    passed = waiting.join(verdicts.where(F.col("status") == PASSED), "batch_id", "left_semi")
    payments = passed.select("batch_id", F.explode(parse_batch_body("body")[1]).alias("t"))
    payments.select("t.*", "batch_id").write.mode("append").parquet(f"{zone}/payments")
    verdicts.join(recorded, ["batch_id", "status"], "left_anti").write.mode("append").parquet(f"{zone}/files")


def held_files(spark: SparkSession, zone: str) -> DataFrame:
    """Files that are held back, with their recorded status."""
    files = _read(spark, f"{zone}/files", FILES)
    return files.join(files.where(F.col("status") == PASSED), "batch_id", "left_anti")


def published_payments(spark: SparkSession, zone: str) -> DataFrame:
    """The clean payments of all published files, one row for each ID.

    Of several complete copies the one with the earliest time stays, then the
    one of the smallest file ID, whatever the order of publishing.
    """
    passed = _read(spark, f"{zone}/files", FILES).where(F.col("status") == PASSED)
    rows = _read(spark, f"{zone}/payments", PAYMENTS)
    clean = parse_timestamp(drop_incomplete(rows.join(passed, "batch_id", "left_semi")))
    order = Window.partitionBy("transaction_id").orderBy(F.col("transaction_ts").asc_nulls_last(), "batch_id")
    kept = clean.withColumn("copy", F.row_number().over(order)).where("copy = 1")
    return kept.select(*TRANSACTION_FIELDS, "batch_id")


def publish_validated_batches(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the labelled batch files that pass the validator; returns their clean payments."""
    zone = run_dir(spark, "published_batches")
    masters = (read_table(spark, root, f"{name}_master") for name in ("customer", "account", "merchant"))
    publish_batches(read_table(spark, root, "transaction_batches"), *masters, zone)
    return published_payments(spark, zone)


_SPECIAL = {
    "amount": "TRY_CAST(e->>'amount' AS DOUBLE)",
    "is_online": "CASE lower(e->>'is_online') WHEN 'true' THEN true WHEN 'false' THEN false END",
    "is_fraud": "CASE lower(e->>'is_fraud') WHEN 'true' THEN true WHEN 'false' THEN false END",
}
_FIELDS_SQL = ", ".join(f"{_SPECIAL.get(c, f"e->>'{c}'")} AS {c}" for c in TRANSACTION_FIELDS)

PUBLISH_VALIDATED_BATCHES_SQL = f"""WITH verdicts AS ({VALIDATE_JSON_BATCHES_SQL}),
elements AS (
  SELECT batch_id, unnest(json_extract(body, '$[*]')) AS e
  FROM transaction_batches SEMI JOIN (SELECT batch_id FROM verdicts WHERE status = 'PASS') USING (batch_id)
), payments AS (SELECT {_FIELDS_SQL}, batch_id FROM elements),
timed AS (SELECT * REPLACE ({PARSED_TS_SQL} AS transaction_ts) FROM payments)
SELECT DISTINCT ON (transaction_id) * FROM timed
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
ORDER BY transaction_id, transaction_ts NULLS LAST, batch_id"""
