"""Exports, the stream producer format and labelled batch-file validation.

Each function takes ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators.quality import validate_json_batches as _validate
from fraudlake.plans.zones import raw_rows
from fraudlake.schemas import MASTER_KEYS, TABLE_SCHEMAS
from fraudlake.session import run_dir
from fraudlake.sources.files import scan_csv, sink_csv
from fraudlake.sources.tables import read_table
from fraudlake.streaming.records import encode_stream_records as _encode

MASTER_TABLES = ("customer_master", "account_master", "merchant_master")


def row_json(df: DataFrame) -> DataFrame:
    """Adds ``row_json``: the row as one JSON object with explicit nulls."""
    return df.withColumn(
        "row_json",
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}),
    )


def export_master_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the three master tables as headed CSV and returns what reads back.

    Each table goes to its own folder, replacing what was there; an empty
    table leaves its folder untouched.
    """
    base = run_dir(spark, "master_csv")
    parts = []
    for name in MASTER_TABLES:
        path = f"{base}/{name}"
        if not sink_csv(read_table(spark, root, name), path):
            continue
        back = scan_csv(spark, path, TABLE_SCHEMAS[name])
        parts.append(
            row_json(back).select(
                F.lit(name).alias("source_table"),
                F.col(MASTER_KEYS[name]).alias("source_key"),
                "row_json",
            )
        )
    if not parts:
        return spark.createDataFrame([], "source_table string, source_key string, row_json string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payment as a stream record: customer key and one-line JSON value."""
    return _encode(raw_rows(spark, root))


def validate_json_batches(spark: SparkSession, root: str) -> DataFrame:
    """The validator over each labelled batch file."""
    return _validate(
        read_table(spark, root, "transaction_batches"),
        read_table(spark, root, "customer_master"),
        read_table(spark, root, "account_master"),
        read_table(spark, root, "merchant_master"),
    )


def _batch_sql() -> str:
    fields = []
    for name, kind in (
        ("transaction_id", None),
        ("customer_id", None),
        ("account_id", None),
        ("merchant_id", None),
        ("country_code", None),
        ("registered_country", None),
        ("fraud_type", None),
        ("amount", "DOUBLE"),
        ("is_fraud", "BOOLEAN"),
    ):
        if kind == "DOUBLE":
            fields.append(f"TRY_CAST(e->>'{name}' AS DOUBLE) AS {name}")
        elif kind == "BOOLEAN":
            fields.append(
                f"CASE lower(e->>'{name}') WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
            )
        else:
            fields.append(f"e->>'{name}' AS {name}")
    cols = ",\n         ".join(fields)
    return f"""WITH files AS (
  SELECT batch_id, file_name, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS parsed
  FROM transaction_batches
), payments AS (
  SELECT batch_id, {cols}
  FROM (SELECT batch_id, unnest(json_extract(body, '$[*]')) AS e FROM files WHERE parsed)
), counts AS (
  SELECT batch_id, count(*) AS total_rows,
    count(DISTINCT transaction_id) + CAST(count(*) FILTER (WHERE transaction_id IS NULL) > 0 AS INTEGER)
      AS distinct_ids,
    count(*) FILTER (WHERE customer_id IS NULL
                     OR customer_id NOT IN (SELECT customer_id FROM customer_master))
      AS orphan_customer_ids,
    count(*) FILTER (WHERE account_id IS NULL
                     OR account_id NOT IN (SELECT account_id FROM account_master))
      AS orphan_account_ids,
    count(*) FILTER (WHERE merchant_id IS NULL
                     OR merchant_id NOT IN (SELECT merchant_id FROM merchant_master))
      AS orphan_merchant_ids,
    count(*) FILTER (WHERE is_fraud AND fraud_type = 'GEO_ANOMALY'
                     AND country_code IS NOT DISTINCT FROM registered_country) AS invalid_geo_labels,
    count(*) FILTER (WHERE is_fraud AND fraud_type = 'HIGH_VALUE' AND amount < 1000
                     AND NOT isnan(amount)) AS invalid_high_value_labels
  FROM payments GROUP BY batch_id
), joined AS (
  SELECT f.batch_id, f.file_name, f.parsed,
    coalesce(c.total_rows, 0) AS total_rows, coalesce(c.distinct_ids, 0) AS distinct_ids,
    coalesce(c.total_rows, 0) - coalesce(c.distinct_ids, 0) AS duplicate_ids,
    coalesce(c.orphan_customer_ids, 0) AS orphan_customer_ids,
    coalesce(c.orphan_account_ids, 0) AS orphan_account_ids,
    coalesce(c.orphan_merchant_ids, 0) AS orphan_merchant_ids,
    coalesce(c.invalid_geo_labels, 0) AS invalid_geo_labels,
    coalesce(c.invalid_high_value_labels, 0) AS invalid_high_value_labels
  FROM files f LEFT JOIN counts c USING (batch_id)
)
SELECT *, CASE WHEN NOT parsed THEN 'ERROR'
               WHEN duplicate_ids + orphan_customer_ids + orphan_account_ids + orphan_merchant_ids
                    + invalid_geo_labels + invalid_high_value_labels = 0 THEN 'PASS'
               ELSE 'FAIL' END AS status
FROM joined"""


VALIDATE_JSON_BATCHES_SQL = _batch_sql()
