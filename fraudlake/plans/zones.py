"""The processed and feature zones as lazy DataFrames over a table folder.

Reports read these instead of the written zones, so that Catalyst plans the
cleaning, the scoring and the report as one query and no zone is written
twice. A report names the payment columns it uses, so that wide ones it does
not use are never read.

The SQL constants state the same rows in DuckDB's dialect over the tables
registered as views under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.operators.clean import TIE_COLUMNS, clean_transactions, columns_to_clean
from fraudlake.operators.features import score_transactions
from fraudlake.sources.tables import read_table


def raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row of the raw zone, repeats included."""
    return read_table(spark, root, "raw_transactions")


def processed_rows(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Rows of the processed zone, computed from the raw zone.

    With ``columns`` named, only they and what cleaning needs for them are
    read and shuffled; their values are those of the full zone.
    """
    raw = raw_rows(spark, root)
    return clean_transactions(raw.select(*columns_to_clean(columns)) if columns else raw)


# Beside the amount and the time, the payment columns that the risk flags read.
FLAG_INPUTS = ("country_code", "registered_country", "is_online", "customer_risk_tier")


def feature_rows(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Rows of the feature zone, computed from the raw zone; ``columns`` as in ``processed_rows``."""
    return score_transactions(processed_rows(spark, root, *((*FLAG_INPUTS, *columns) if columns else ())))


_ORDER_TAIL = ", ".join(f"{c} NULLS FIRST" for c in TIE_COLUMNS)

# DuckDB expression of the parsed payment time (UTC), from the text column `transaction_ts`.
PARSED_TS_SQL = r"""CASE WHEN regexp_full_match(transaction_ts,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN timezone('UTC', TRY_CAST(
        CASE WHEN regexp_matches(transaction_ts, '(Z|[+-][0-9]{2}:[0-9]{2})$')
             THEN transaction_ts ELSE transaction_ts || 'Z' END AS TIMESTAMPTZ))
    END"""

# DuckDB ORDER BY of the copies of one ID, best first, over parsed times.
COPY_ORDER_SQL = (
    "CASE WHEN customer_id IS NOT NULL AND amount IS NOT NULL THEN 0 ELSE 1 END, "
    f"transaction_ts IS NULL, transaction_ts, year, month, day, {_ORDER_TAIL}"
)


def processed_ctes(source: str = "raw_transactions", name: str = "processed") -> str:
    """CTEs computing the processed rows of ``source`` as ``name``.

    For the default name the helpers are `parsed` (every row, times parsed)
    and `ranked`; otherwise they are prefixed with ``name``.
    """
    parsed = "parsed" if name == "processed" else f"{name}_parsed"
    ranked = "ranked" if name == "processed" else f"{name}_ranked"
    return f"""
{parsed} AS (
  SELECT * REPLACE ({PARSED_TS_SQL} AS transaction_ts)
  FROM {source}
),
{ranked} AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}) AS copy_rank
  FROM {parsed} WHERE transaction_id IS NOT NULL
),
{name} AS (
  SELECT * EXCLUDE (copy_rank) FROM {ranked}
  WHERE copy_rank = 1 AND customer_id IS NOT NULL AND amount IS NOT NULL
)"""


# Common table expressions: `parsed` (times parsed), `processed` (one kept copy per ID).
PROCESSED_CTES = processed_ctes()

# Continues `processed` into `features`: the feature zone's rows.
FEATURE_TAIL_CTES = """,
flagged AS (
  SELECT *,
    CAST(hour(transaction_ts) AS INTEGER) AS transaction_hour,
    CASE WHEN hour(transaction_ts) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS night_transaction_flag,
    CASE WHEN country_code <> registered_country THEN 1 ELSE 0 END AS foreign_transaction_flag,
    CASE WHEN amount > 1000 THEN 1 ELSE 0 END AS high_amount_flag,
    CASE WHEN upper(customer_risk_tier) = 'HIGH' THEN 1 ELSE 0 END AS high_risk_customer_flag,
    CASE WHEN is_online THEN 1 ELSE 0 END AS online_transaction_flag
  FROM processed WHERE transaction_ts IS NOT NULL
),
scored AS (
  SELECT *, CAST(night_transaction_flag + foreign_transaction_flag + high_amount_flag
                 + high_risk_customer_flag + online_transaction_flag AS INTEGER) AS fraud_risk_score
  FROM flagged
),
features AS (
  SELECT *, CASE WHEN fraud_risk_score >= 4 THEN 'HIGH'
                 WHEN fraud_risk_score >= 2 THEN 'MEDIUM' ELSE 'LOW' END AS fraud_risk_band
  FROM scored
)"""

# Adds `features`: the feature zone's rows.
FEATURE_CTES = PROCESSED_CTES + FEATURE_TAIL_CTES

# The processed zone: one kept, complete copy per transaction ID.
PROCESSED_ZONE_SQL = f"WITH {PROCESSED_CTES}\nSELECT * FROM processed"

# The feature zone: processed rows with a parsed time, plus the eight features.
FEATURE_ZONE_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM features"


def with_processed(select: str) -> str:
    """SQL that runs ``select`` with the `processed` rows in scope."""
    return f"WITH {PROCESSED_CTES}\n{select}"


def with_features(select: str) -> str:
    """SQL that runs ``select`` with the `features` rows in scope."""
    return f"WITH {FEATURE_CTES}\n{select}"
