"""The batch jobs: cleaning (raw to processed zone) and scoring (processed to
feature zone), plus incremental refresh, history merge and quarantine.

Each job takes its source and target as arguments, reads with a declared
schema, writes Parquet partitioned by arrival date and reports its input and
output schema and row counts. Counts are taken with ``DataFrame.observe``
during the single write, so the plan runs once, not once per count.
"""

from __future__ import annotations

import datetime as dt
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fraudlake.functions.timestamps import arrival_date
from fraudlake.operators.clean import clean_transactions, quarantine_rows
from fraudlake.operators.clean import stage_counts as _stage_counts
from fraudlake.operators.features import feature_preview, score_transactions
from fraudlake.plans.zones import (
    COPY_ORDER_SQL,
    FEATURE_ZONE_SQL,
    PARSED_TS_SQL,
    PROCESSED_ZONE_SQL,
    processed_ctes,
    raw_rows,
    with_processed,
)
from fraudlake.schemas import FEATURES, PARTITION_COLUMNS, PROCESSED, RAW
from fraudlake.session import run_dir, shared_dir
from fraudlake.sources.files import scan_processed, scan_raw, sink_parquet
from fraudlake.sources.tables import scan_catalog, table_path

log = logging.getLogger("fraudlake.jobs")


def read_source(spark: SparkSession, source, fmt: str = "parquet", schema=RAW) -> DataFrame:
    """A job's input: a DataFrame, a catalog table ``db.table``, or a path.

    ``fmt`` is ``parquet`` for Parquet files or ``json`` for the landed raw
    zone of (gzip) JSON lines under arrival-date folders.
    """
    if isinstance(source, DataFrame):
        return source
    if fmt == "table":
        database, table = source.split(".", 1)
        return scan_catalog(spark, database, table)
    if fmt == "json":
        return scan_raw(spark, source, schema)
    return spark.read.schema(schema).parquet(source)


def _write_observed(df: DataFrame, target: str, rebalance: bool, dynamic: bool = False) -> None:
    if rebalance:
        df = df.hint("rebalance", *PARTITION_COLUMNS)
    sink_parquet(df, target, dynamic=dynamic)


def _rows(observed: Observation) -> int:
    """Rows that a finished write observed; Spark reports no metrics for a branch it found empty."""
    try:
        return observed.get["rows"]
    except Py4JJavaError:
        return 0


def run_clean_job(
    spark: SparkSession,
    source,
    target: str,
    fmt: str = "parquet",
    dynamic: bool = False,
    rebalance: bool = True,
) -> dict:
    """Raw zone to processed zone: parse, deduplicate, drop incomplete rows, write.

    The whole target is replaced unless ``dynamic``, which replaces only the
    arrival dates present in the output. ``rebalance`` lets AQE size the
    output files per date instead of writing one file per task and date.
    Returns the input and output row counts.
    """
    raw_in, processed_out = Observation("raw"), Observation("processed")
    raw = read_source(spark, source, fmt).observe(raw_in, F.count(F.lit(1)).alias("rows"))
    processed = clean_transactions(raw).observe(
        processed_out, F.count(F.lit(1)).alias("rows")
    )
    log.info("Source schema: %s", raw.schema.simpleString())
    _write_observed(processed, target, rebalance, dynamic)
    counts = {"raw": _rows(raw_in), "processed": _rows(processed_out)}
    log.info("Processed schema: %s", processed.schema.simpleString())
    log.info("Source record count: %d; processed record count: %d", counts["raw"], counts["processed"])
    return counts


def run_feature_job(
    spark: SparkSession,
    source,
    target: str,
    fmt: str = "parquet",
    preview: int = 20,
    rebalance: bool = True,
) -> dict:
    """Processed zone to feature zone: drop unscorable rows, add features, write.

    Logs a preview of the ``preview`` smallest IDs read back from the
    written zone. Returns the input and output row counts.
    """
    rows_in, rows_out = Observation("processed"), Observation("features")
    processed = read_source(spark, source, fmt, PROCESSED).observe(
        rows_in, F.count(F.lit(1)).alias("rows")
    )
    features = score_transactions(processed).observe(rows_out, F.count(F.lit(1)).alias("rows"))
    _write_observed(features, target, rebalance)
    counts = {"processed": _rows(rows_in), "features": _rows(rows_out)}
    log.info("Processed record count: %d; feature record count: %d", counts["processed"], counts["features"])
    if preview:
        shown = feature_preview(scan_processed(spark, target, FEATURES), preview).collect()
        for row in shown:
            log.info("preview %s", row.asDict())
    return counts


def clean_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Runs the cleaning job on the folder's raw zone; returns the written processed zone."""
    target = run_dir(spark, "processed")
    run_clean_job(spark, table_path(root, "raw_transactions"), target)
    return scan_processed(spark, target, PROCESSED)


def score_feature_zone(spark: SparkSession, root: str) -> DataFrame:
    """Runs the cleaning and feature jobs; returns the written feature zone."""
    base = run_dir(spark, "zones")
    run_clean_job(spark, table_path(root, "raw_transactions"), f"{base}/processed")
    run_feature_job(spark, f"{base}/processed", f"{base}/features")
    return scan_processed(spark, f"{base}/features", FEATURES)


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts before and after each batch job, with drop counts."""
    return _stage_counts(raw_rows(spark, root))


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Writes the raw rows that miss the feature zone, with reasons, beside the processed zone.

    Returns the written rows.
    """
    base = run_dir(spark, "zones")
    raw = read_source(spark, table_path(root, "raw_transactions"))
    run_clean_job(spark, raw, f"{base}/processed")
    quarantine_rows(raw).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def refresh_partitions(spark: SparkSession, raw_slice: DataFrame, zone: str) -> None:
    """Rebuilds only the arrival dates of a new raw slice in a processed zone.

    Each date present in the cleaned slice is replaced by the cleaning result
    of the slice alone; other dates stay as they are. A date whose rows all
    lose to copies on other dates is written without rows. A rerun after a
    stop gives the same zone.
    """
    run_clean_job(spark, raw_slice, zone, dynamic=True)
    kept = clean_transactions(raw_slice)
    dates = raw_slice.select(*PARTITION_COLUMNS).distinct()
    for date in dates.exceptAll(kept.select(*PARTITION_COLUMNS).distinct()).collect():
        folder = "/".join(f"{c}={date[c]}" for c in PARTITION_COLUMNS)
        kept.limit(0).drop(*PARTITION_COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{zone}/{folder}")


# Arrival date from which the raw zone counts as a new slice, unless one is given.
REFRESH_CUT = dt.date(2025, 3, 16)


def refresh_processed_partitions(
    spark: SparkSession, root: str, cut: dt.date = REFRESH_CUT
) -> DataFrame:
    """Builds the zone from raw dates before ``cut``, refreshes it with the rest."""
    zone = run_dir(spark, "processed")
    raw = raw_rows(spark, root)
    cut_col = F.to_date(F.lit(cut.isoformat()))
    run_clean_job(spark, raw.filter(arrival_date() < cut_col), zone)
    refresh_partitions(spark, raw.filter(arrival_date() >= cut_col), zone)
    return scan_processed(spark, zone, PROCESSED)


def upsert_history(spark: SparkSession, history: str, raw_slice: DataFrame, name: str) -> None:
    """Merges a raw slice into a processed history that outlives the raw zone.

    The cleaned slice becomes the partition ``slice=<name>`` of the history,
    and ``read_history`` lets the best copy of each transaction ID win. Earlier
    slices are never rewritten, so a stop cannot lose or repeat their rows.
    The partition appears with one rename: readers see the slice whole or not
    at all. The same slice merged again replaces itself. Names order the
    slices; a start date in ISO form does.
    """
    shared_dir(spark)
    rows = clean_transactions(raw_slice).withColumn("slice", F.lit(name))
    rows.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice").parquet(history)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """One row per transaction ID over all merged slices.

    The earliest parsed time wins (nulls last), then the earliest arrival
    date, then the earlier slice. No rows when nothing has been merged.
    """
    schema = StructType([*PROCESSED.fields, StructField("slice", StringType())])
    try:
        slices = spark.read.schema(schema).parquet(history)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PROCESSED)
    order = Window.partitionBy("transaction_id").orderBy(F.asc_nulls_last("transaction_ts"), *PARTITION_COLUMNS, "slice")
    best = slices.withColumn("_copy", F.row_number().over(order)).where("_copy = 1")
    return best.select(*PROCESSED.fieldNames())


def upsert_processed_history(spark: SparkSession, root: str, slice_days: int = 7) -> DataFrame:
    """Merges the raw zone into a new history slice by slice, in arrival-date order.

    Slices are runs of ``slice_days`` arrival dates from the earliest date
    on. The final history equals the cleaning job over the whole raw zone.
    """
    history = run_dir(spark, "history")
    raw = raw_rows(spark, root)
    bounds = raw.agg(F.min(arrival_date()).alias("lo"), F.max(arrival_date()).alias("hi")).first()
    if bounds["lo"] is not None:
        start = bounds["lo"]
        while start <= bounds["hi"]:
            end = start + dt.timedelta(days=slice_days)
            in_slice = (arrival_date() >= F.lit(start)) & (arrival_date() < F.lit(end))
            upsert_history(spark, history, raw.filter(in_slice), start.isoformat())
            start = end
    return read_history(spark, history)


# Reference SQL (DuckDB) of the jobs' outputs.

CLEAN_RAW_ZONE_SQL = PROCESSED_ZONE_SQL
SCORE_FEATURE_ZONE_SQL = FEATURE_ZONE_SQL
# Merging daily or weekly slices in date order gives the cleaning job's result.
UPSERT_PROCESSED_HISTORY_SQL = PROCESSED_ZONE_SQL

STAGE_COUNTS_SQL = with_processed(
    """, totals AS (
  SELECT (SELECT count(*) FROM raw_transactions) AS raw_rows,
         (SELECT count(*) FROM processed) AS processed_rows,
         (SELECT count(*) FROM processed WHERE transaction_ts IS NOT NULL) AS feature_rows,
         (SELECT count(*) FROM ranked WHERE copy_rank > 1
            AND transaction_id IN (SELECT transaction_id FROM processed)) AS duplicates
)
SELECT 'raw' AS stage, raw_rows AS row_count, 19 AS column_count, 0::BIGINT AS dropped_duplicates,
       0::BIGINT AS dropped_incomplete, 0::BIGINT AS dropped_unscorable FROM totals
UNION ALL
SELECT 'processed', processed_rows, 19, duplicates, raw_rows - processed_rows - duplicates, 0
FROM totals
UNION ALL
SELECT 'features', feature_rows, 27, 0, 0, processed_rows - feature_rows FROM totals"""
)

QUARANTINE_REJECTED_ROWS_SQL = f"""WITH marked AS (
  SELECT transaction_id, transaction_ts AS ts_text, year, month, day, customer_id, account_id,
         merchant_id, merchant_category, amount, currency, country_code, registered_country,
         is_online, device_type, device_fingerprint, customer_risk_tier, fraud_type, is_fraud,
         {PARSED_TS_SQL} AS transaction_ts
  FROM raw_transactions
), ranked_rows AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}, ts_text NULLS FIRST)
      AS copy_rank,
    min(CASE WHEN customer_id IS NOT NULL AND amount IS NOT NULL THEN 0 ELSE 1 END)
      OVER (PARTITION BY transaction_id) AS best_incomplete
  FROM marked
)
SELECT CASE WHEN transaction_id IS NULL THEN 'null_id'
            WHEN best_incomplete = 1 THEN 'incomplete'
            WHEN copy_rank > 1 THEN 'duplicate'
            ELSE 'unparseable_ts' END AS reason,
       transaction_id, ts_text AS transaction_ts, year, month, day
FROM ranked_rows
WHERE transaction_id IS NULL OR best_incomplete = 1 OR copy_rank > 1 OR transaction_ts IS NULL"""

_ARRIVAL_SQL = "make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))"
REFRESH_PROCESSED_PARTITIONS_SQL = f"""WITH
older_raw AS (SELECT * FROM raw_transactions WHERE {_ARRIVAL_SQL} < DATE '2025-03-16'),
slice_raw AS (SELECT * FROM raw_transactions WHERE {_ARRIVAL_SQL} >= DATE '2025-03-16'),
{processed_ctes("older_raw", "older_zone")},
{processed_ctes("slice_raw", "slice_zone")}
SELECT * FROM older_zone UNION ALL SELECT * FROM slice_zone"""
