"""Stream jobs over a table folder's ``stream_records``, drained to completion.

Each function takes ``(spark, root)``, runs its streaming queries with an
``availableNow`` trigger and a checkpoint in a fresh folder under the
shared folder, and returns what the sinks hold once the stream is drained.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudlake.plans.jobs import run_clean_job, run_feature_job
from fraudlake.plans.zones import FEATURE_TAIL_CTES, PARSED_TS_SQL, feature_rows, processed_ctes
from fraudlake.schemas import FEATURES
from fraudlake.session import run_dir
from fraudlake.sources.files import scan_processed
from fraudlake.sources.tables import read_table, table_path
from fraudlake.streaming import alerts, jobs, models, sharing
from fraudlake.streaming.records import read_landed, scan_landed, stream_source

DRAIN = {"availableNow": True}


def _records(spark: SparkSession, root: str) -> DataFrame:
    return stream_source(spark, table_path(root, "stream_records"))


def _result(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What a drained query wrote; a query that had nothing to write may have made no folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _follow(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What another query writes to ``path``, as a stream."""
    return spark.readStream.schema(schema).parquet(path)


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def land(spark: SparkSession, root: str, base: str) -> None:
    """Lands the stream under ``base``: raw zone in ``raw``, errors in ``errors``."""
    _drain(
        jobs.land_raw(_records(spark, root), f"{base}/raw", f"{base}/_checkpoints/raw", DRAIN),
        jobs.quarantine_errors(
            _records(spark, root), f"{base}/errors", f"{base}/_checkpoints/errors", DRAIN
        ),
    )


def land_stream_raw(spark: SparkSession, root: str) -> DataFrame:
    """Lands every decodable record unchanged under its arrival date; returns the raw zone."""
    base = run_dir(spark, "stream_landing")
    land(spark, root, base)
    return scan_landed(spark, f"{base}/raw")


def stream_quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Lands the stream and returns the error area: every undecodable record by error type."""
    base = run_dir(spark, "stream_landing")
    land(spark, root, base)
    fields = "sequence_number long, shard_id string, data string, arrival_ts timestamp, error_type string"
    return _result(spark, f"{base}/errors", fields)


def stream_decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Decodes every distinct record of the stream into payment fields."""
    base = run_dir(spark, "stream_decoded")
    records = _records(spark, root)
    _drain(jobs.decode_to_table(records, f"{base}/out", f"{base}/_checkpoint", DRAIN))
    return _result(spark, f"{base}/out", jobs.decoded_stream(records).schema)


def stream_score_live(spark: SparkSession, root: str) -> DataFrame:
    """Scores every decodable stream record as it arrives."""
    base = run_dir(spark, "stream_scores")
    records = _records(spark, root)
    _drain(jobs.score_live(records, f"{base}/out", f"{base}/_checkpoint", DRAIN))
    scores = jobs.live_scores(records).select(*jobs.LIVE_SCORE_COLUMNS)
    return _result(spark, f"{base}/out", scores.schema)


def stream_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of live-scored records per band, after the stream is drained."""
    base = run_dir(spark, "stream_bands")
    _drain(jobs.band_counts(_records(spark, root), f"{base}/out", f"{base}/_checkpoint", DRAIN))
    return _result(spark, f"{base}/out", "fraud_risk_band string, records long, fraud_labelled long")


def stream_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records received, decoded and quarantined per arrival day and shard."""
    base = run_dir(spark, "stream_arrivals")
    _drain(jobs.arrival_log(_records(spark, root), f"{base}/log", f"{base}/_checkpoint", DRAIN))
    return jobs.arrival_counts(_result(spark, f"{base}/log", jobs.ARRIVAL_LOG))


def stream_dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The first-arriving record of each payment on the stream, with its copy count."""
    base = run_dir(spark, "stream_first_copies")
    _drain(jobs.first_copies(_records(spark, root), f"{base}/changes", f"{base}/_checkpoint", DRAIN))
    final = jobs.latest_state(_result(spark, f"{base}/changes", jobs.FIRST_COPIES), ["transaction_id"])
    return final.select("transaction_id", "sequence_number", "arrival_ts", "copies")


def stream_late_records(spark: SparkSession, root: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Stream records that arrived more than an hour after the payment."""
    base = run_dir(spark, "stream_late")
    _drain(
        jobs.late_records(
            _records(spark, root), f"{base}/out", f"{base}/_checkpoint", max_delay_seconds, DRAIN
        )
    )
    return _result(spark, f"{base}/out", jobs.LATE_RECORDS)


def stream_customer_velocity(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Customers with five or more distinct payments in one event-time minute."""
    base = run_dir(spark, "stream_velocity")
    _drain(
        jobs.customer_windows(_records(spark, root), f"{base}/changes", f"{base}/_checkpoint", trigger=DRAIN)
    )
    return jobs.velocity_windows(_result(spark, f"{base}/changes", jobs.CUSTOMER_WINDOWS), min_count)


def stream_fraud_alerts(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """Each customer's suspicious stream payments as cases, one for each episode, with contact details."""
    base = run_dir(spark, "stream_alerts")
    changes, runs, cases = ((f"{base}/{name}", f"{base}/_checkpoints/{name}") for name in ("changes", "runs", "cases"))
    _drain(alerts.first_payments(_records(spark, root), *changes, DRAIN))
    _drain(alerts.daily_runs(_follow(spark, changes[0], alerts.FIRST_PAYMENTS), *runs, gap_seconds, DRAIN))
    customers = read_table(spark, root, "customer_master")
    _drain(alerts.fraud_alerts(_follow(spark, runs[0], alerts.DAY_RUNS), customers, *cases, gap_seconds, DRAIN))
    return alerts.current_cases(_result(spark, cases[0], alerts.ALERTS))


def score_stream_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits the flag weights on the raw zone, stores them, and gives each stream record a fraud probability."""
    base = run_dir(spark, "stream_model")
    models.store_flag_weights(feature_rows(spark, root, "is_fraud"), f"{base}/model")
    records = _records(spark, root)
    _drain(models.score_with_model(records, f"{base}/model", f"{base}/out", f"{base}/_checkpoint", DRAIN))
    return _result(spark, f"{base}/out", models.PROBABILITIES)


def stream_to_feature_zone(spark: SparkSession, root: str) -> DataFrame:
    """Lands the stream, then runs the cleaning and feature jobs on what landed."""
    base = run_dir(spark, "stream_zones")
    land(spark, root, base)
    run_clean_job(spark, read_landed(spark, f"{base}/raw"), f"{base}/processed")
    run_feature_job(spark, f"{base}/processed", f"{base}/features")
    return scan_processed(spark, f"{base}/features", FEATURES)


def stream_shared_devices(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Stream records on a device or account that another customer used minutes before."""
    base = run_dir(spark, "stream_shared")
    _drain(sharing.shared_devices(_records(spark, root), base, f"{base}/_checkpoint", minutes, DRAIN))
    return sharing.read_shared(spark, base)


# Reference SQL (DuckDB) of the drained streams' results.

_DECODED_CTES = """records AS (
  SELECT * REPLACE (timezone('UTC', arrival_ts) AS arrival_ts)
  FROM (SELECT DISTINCT ON (sequence_number) * FROM stream_records)
),
decoded AS (
  SELECT sequence_number, shard_id, partition_key, arrival_ts, data,
         coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AS decode_ok
  FROM records
),
fields AS (
  SELECT sequence_number, shard_id, partition_key, arrival_ts, decode_ok,
    CASE WHEN decode_ok THEN data->>'transaction_id' END AS transaction_id,
    CASE WHEN decode_ok THEN data->>'customer_id' END AS customer_id,
    CASE WHEN decode_ok THEN data->>'account_id' END AS account_id,
    CASE WHEN decode_ok THEN data->>'merchant_id' END AS merchant_id,
    CASE WHEN decode_ok THEN data->>'merchant_category' END AS merchant_category,
    CASE WHEN decode_ok THEN TRY_CAST(data->>'amount' AS DOUBLE) END AS amount,
    CASE WHEN decode_ok THEN data->>'currency' END AS currency,
    CASE WHEN decode_ok THEN data->>'transaction_ts' END AS transaction_ts,
    CASE WHEN decode_ok THEN data->>'country_code' END AS country_code,
    CASE WHEN decode_ok THEN data->>'registered_country' END AS registered_country,
    CASE WHEN decode_ok THEN CASE lower(data->>'is_online') WHEN 'true' THEN true
                                  WHEN 'false' THEN false END END AS is_online,
    CASE WHEN decode_ok THEN data->>'device_type' END AS device_type,
    CASE WHEN decode_ok THEN data->>'device_fingerprint' END AS device_fingerprint,
    CASE WHEN decode_ok THEN data->>'customer_risk_tier' END AS customer_risk_tier,
    CASE WHEN decode_ok THEN data->>'fraud_type' END AS fraud_type,
    CASE WHEN decode_ok THEN CASE lower(data->>'is_fraud') WHEN 'true' THEN true
                                  WHEN 'false' THEN false END END AS is_fraud,
    data
  FROM decoded
)"""

STREAM_DECODE_RECORDS_SQL = f"WITH {_DECODED_CTES}\nSELECT * EXCLUDE (data) FROM fields"

LAND_STREAM_RAW_SQL = f"""WITH {_DECODED_CTES}
SELECT data AS value, strftime(arrival_ts, '%Y') AS year,
       strftime(arrival_ts, '%m') AS month,
       strftime(arrival_ts, '%d') AS day
FROM decoded WHERE decode_ok"""

STREAM_QUARANTINE_RECORDS_SQL = f"""WITH {_DECODED_CTES}
SELECT sequence_number, shard_id, data, arrival_ts,
       CASE WHEN trim(coalesce(data, '')) = '' THEN 'empty_record' ELSE 'malformed_json' END
         AS error_type
FROM decoded WHERE NOT decode_ok"""

_LIVE_CTES = (
    _DECODED_CTES
    + f""",
processed AS (
  SELECT * REPLACE ({PARSED_TS_SQL} AS transaction_ts) FROM fields
  WHERE decode_ok AND transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND amount IS NOT NULL
)"""
    + FEATURE_TAIL_CTES
)

STREAM_SCORE_LIVE_SQL = f"""WITH {_LIVE_CTES}
SELECT sequence_number, transaction_id, arrival_ts, transaction_ts, transaction_hour,
       night_transaction_flag, foreign_transaction_flag, high_amount_flag,
       high_risk_customer_flag, online_transaction_flag, fraud_risk_score, fraud_risk_band
FROM features"""

STREAM_BAND_COUNTS_SQL = f"""WITH {_LIVE_CTES}
SELECT fraud_risk_band, count(*) AS records, count(*) FILTER (WHERE is_fraud) AS fraud_labelled
FROM features GROUP BY fraud_risk_band"""

STREAM_ARRIVAL_COUNTS_SQL = f"""WITH {_DECODED_CTES}
SELECT CAST(arrival_ts AS DATE) AS arrival_date, shard_id, count(*) AS records,
       count(*) FILTER (WHERE decode_ok) AS decoded,
       count(*) FILTER (WHERE NOT decode_ok) AS quarantined,
       count(DISTINCT partition_key) AS distinct_keys
FROM decoded GROUP BY 1, 2"""

STREAM_DEDUP_TRANSACTIONS_SQL = f"""WITH {_DECODED_CTES}
SELECT transaction_id, arg_min(sequence_number, (arrival_ts, sequence_number)) AS sequence_number,
       min(arrival_ts) AS arrival_ts, count(*) AS copies
FROM fields WHERE decode_ok AND transaction_id IS NOT NULL GROUP BY transaction_id"""

STREAM_LATE_RECORDS_SQL = f"""WITH {_DECODED_CTES},
timed AS (SELECT *, {PARSED_TS_SQL} AS event_ts FROM fields WHERE decode_ok)
SELECT sequence_number, transaction_id, event_ts AS transaction_ts, arrival_ts,
       CAST(floor((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM timed
WHERE event_ts IS NOT NULL AND epoch_us(arrival_ts) - epoch_us(event_ts) > 3600000000"""

STREAM_CUSTOMER_VELOCITY_SQL = f"""WITH {_DECODED_CTES},
timed AS (SELECT *, {PARSED_TS_SQL} AS event_ts FROM fields
          WHERE decode_ok AND transaction_id IS NOT NULL AND customer_id IS NOT NULL
            AND customer_id <> ''),
windows AS (SELECT customer_id, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
                   count(DISTINCT transaction_id) AS transactions,
                   count(DISTINCT merchant_id) AS merchants
            FROM timed WHERE event_ts IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       transactions, merchants
FROM windows WHERE transactions >= 5"""

STREAM_TO_FEATURE_ZONE_SQL = f"""WITH {_DECODED_CTES},
landed_raw AS (
  SELECT * EXCLUDE (sequence_number, shard_id, partition_key, arrival_ts, decode_ok, data),
         strftime(arrival_ts, '%Y') AS year,
         strftime(arrival_ts, '%m') AS month,
         strftime(arrival_ts, '%d') AS day
  FROM fields WHERE decode_ok
),
{processed_ctes("landed_raw")}{FEATURE_TAIL_CTES}
SELECT * FROM features"""

STREAM_FRAUD_ALERTS_SQL = f"""WITH {_LIVE_CTES},
payments AS (
  SELECT DISTINCT ON (transaction_id) * FROM features WHERE customer_id <> ''
  ORDER BY transaction_id, arrival_ts, sequence_number
), judged AS (
  SELECT *, fraud_risk_band = 'HIGH' OR count(*) OVER (
    PARTITION BY customer_id, time_bucket(INTERVAL 1 MINUTE, transaction_ts)) >= 5 AS suspicious
  FROM payments
), gaps AS (
  SELECT *, coalesce(transaction_ts - lag(transaction_ts) OVER w > INTERVAL 1 HOUR, true) AS opens
  FROM judged WHERE suspicious WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_ts)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (
    PARTITION BY customer_id ORDER BY transaction_ts, opens DESC ROWS UNBOUNDED PRECEDING) AS number
  FROM gaps
), cases AS (
  SELECT customer_id, min(transaction_ts) AS opened_ts, max(transaction_ts) AS last_ts, count(*) AS payments,
         count(*) FILTER (WHERE fraud_risk_band = 'HIGH') AS high_band, max(fraud_risk_score) AS max_score
  FROM numbered GROUP BY customer_id, number
)
SELECT cases.*, email, kyc_status FROM cases LEFT JOIN customer_master USING (customer_id)"""

STREAM_SHARED_DEVICES_SQL = f"""WITH {_DECODED_CTES},
uses AS (
  SELECT sequence_number, arrival_ts, customer_id, 'device' AS shared, device_fingerprint AS shared_value FROM fields
  UNION ALL SELECT sequence_number, arrival_ts, customer_id, 'account', account_id FROM fields
)
SELECT r.sequence_number, r.shared, r.shared_value, r.customer_id, count(DISTINCT o.customer_id) AS other_customers,
       arg_max(o.sequence_number, (o.arrival_ts, o.sequence_number)) AS last_sequence_number
FROM uses r JOIN uses o ON r.shared = o.shared AND r.shared_value = o.shared_value AND r.customer_id <> o.customer_id
 AND (o.arrival_ts, o.sequence_number) < (r.arrival_ts, r.sequence_number)
 AND o.arrival_ts >= r.arrival_ts - INTERVAL 10 MINUTE
WHERE r.customer_id <> '' AND o.customer_id <> '' AND r.shared_value <> ''
GROUP BY ALL"""
