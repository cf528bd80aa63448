"""Structured Streaming jobs over the transaction stream.

Every job deduplicates re-read copies by sequence number, keeps a
checkpoint, and writes to an exactly-once file sink (or, for running
aggregates, to a table rewritten idempotently per micro-batch), so a stop
and a restart from the checkpoint neither lose nor repeat records.

``trigger`` is a keyword dict for ``DataStreamWriter.trigger``: the default
flushes about every 60 seconds; ``{"availableNow": True}`` drains what is
there and stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlake.functions.timestamps import parse_iso_utc, utc_date
from fraudlake.operators.features import add_features
from fraudlake.schemas import FEATURE_COLUMNS, PARTITION_COLUMNS, TRANSACTION_FIELDS
from fraudlake.streaming.records import (
    arrival_partitions,
    decode_records,
    distinct_records,
    error_type,
    is_json_object,
    one_line,
)

FLUSH_EVERY = {"processingTime": "60 seconds"}
# Layouts of the tables that the jobs below append to.
ARRIVAL_LOG = (
    "arrival_date date, shard_id string, partition_key string, sequence_number long, decoded boolean"
)
FIRST_COPIES = (
    "transaction_id string, sequence_number long, arrival_ts timestamp, copies long, batch long"
)
LATE_RECORDS = (
    "sequence_number long, transaction_id string, transaction_ts timestamp, arrival_ts timestamp, "
    "delay_seconds long"
)
CUSTOMER_WINDOWS = (
    "customer_id string, window_start timestamp, window_end timestamp, ids array<string>, "
    "merchant_ids array<string>, batch long"
)
RECORD_COLUMNS = ("sequence_number", "shard_id", "partition_key", "arrival_ts")


def start(writer, checkpoint: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or FLUSH_EVERY))
    return writer.start(path) if path else writer.start()


def land_raw(
    records: DataFrame,
    raw_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Appends each decodable record on one line, gzipped, under its UTC arrival date."""
    landed = distinct_records(records).filter(is_json_object("data")).select(
        one_line("data").alias("value"), *arrival_partitions()
    )
    writer = (
        landed.writeStream.format("text")
        .option("compression", "gzip")
        .partitionBy(*PARTITION_COLUMNS)
    )
    return start(writer, checkpoint, trigger, raw_path)


# A landed message with what the bus says about it; times keep their microseconds.
LANDED_MESSAGES = (
    "sequence_number long, shard_id string, partition_key string, arrival_ts timestamp, value string, "
    "year string, month string, day string"
)
MESSAGE_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def land_messages(
    records: DataFrame, raw_path: str, checkpoint: str, trigger: dict | None = None, retention: str = "365 days"
) -> StreamingQuery:
    """Appends each decodable record with its bus columns as gzipped JSON lines, by UTC arrival date.

    ``value`` is the record from its opening to its closing brace, byte for
    byte; line breaks between its tokens are kept, since they are escaped.
    ``retention`` is the longest time for which the bus holds a message; it
    bounds the state that tells copies apart.
    """
    landed = distinct_records(records, retention).filter(is_json_object("data")).select(
        *RECORD_COLUMNS,
        F.regexp_replace("data", r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("value"),
        *arrival_partitions(),
    )
    writer = landed.writeStream.format("json").options(compression="gzip", **MESSAGE_TIMES)
    return start(writer.partitionBy(*PARTITION_COLUMNS), checkpoint, trigger, raw_path)


def read_messages(spark: SparkSession, raw_path: str) -> DataFrame:
    """What ``land_messages`` landed."""
    return spark.read.schema(LANDED_MESSAGES).options(**MESSAGE_TIMES).json(raw_path)


def quarantine_errors(
    records: DataFrame,
    errors_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Files every undecodable record under its error type, with its own checkpoint."""
    errors = distinct_records(records).filter(~is_json_object("data")).select(
        "sequence_number", "shard_id", "data", "arrival_ts", error_type("data").alias("error_type")
    )
    writer = errors.writeStream.format("parquet").partitionBy("error_type")
    return start(writer, checkpoint, trigger, errors_path)


def decoded_stream(records: DataFrame) -> DataFrame:
    """Distinct records with ``decode_ok`` and the sixteen payment fields."""
    decoded = decode_records(distinct_records(records))
    return decoded.select(*RECORD_COLUMNS, "decode_ok", *TRANSACTION_FIELDS)


def decode_to_table(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends every distinct record, decoded, to a Parquet table."""
    writer = decoded_stream(records).writeStream.format("parquet")
    return start(writer, checkpoint, trigger, path)


def _parsed_ts() -> Column:
    return parse_iso_utc("transaction_ts")


def live_scores(records: DataFrame) -> DataFrame:
    """Scores each decodable record with a payment ID, customer, amount and parseable time.

    No deduplication by payment: a payment put twice is scored twice.
    """
    return scored_records(decoded_stream(records))


def scored_records(decoded: DataFrame) -> DataFrame:
    """The scorable ones of decoded records with their risk features."""
    scorable = decoded.filter(
        F.col("decode_ok")
        & F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("amount").isNotNull()
        & _parsed_ts().isNotNull()
    ).withColumn("transaction_ts", _parsed_ts())
    return add_features(scorable)


LIVE_SCORE_COLUMNS = ("sequence_number", "transaction_id", "arrival_ts", "transaction_ts") + FEATURE_COLUMNS


def score_live(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends the live score of each record to a Parquet table."""
    writer = live_scores(records).select(*LIVE_SCORE_COLUMNS).writeStream.format("parquet")
    return start(writer, checkpoint, trigger, path)


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def changelog_writer(path: str):
    """Writes each micro-batch to its own folder; a batch that is replayed replaces it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_state(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of a changelog written by an update-mode query."""
    values = [c for c in changelog.columns if c not in keys and c != "batch"]
    newest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch").cast("long")).alias("state")
    )
    return newest.select(*keys, *[F.col(f"state.{c}").alias(c) for c in values])


def band_counts(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of live-scored records and fraud labels per band.

    The counts live in the query's state store; each micro-batch rewrites
    the small result table, which makes a replayed batch harmless.
    """
    counts = live_scores(records).groupBy("fraud_risk_band").agg(
        F.count("*").alias("records"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("fraud_labelled"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(path))
    return start(writer, checkpoint, trigger)


def arrival_log(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends one row per distinct record: arrival day, shard, key and decodability."""
    rows = distinct_records(records).select(
        utc_date("arrival_ts").alias("arrival_date"),
        "shard_id",
        "partition_key",
        "sequence_number",
        is_json_object("data").alias("decoded"),
    )
    return start(rows.writeStream.format("parquet"), checkpoint, trigger, path)


def arrival_counts(log_rows: DataFrame) -> DataFrame:
    """Records received, decoded and quarantined, and distinct keys, per arrival day and shard."""
    return log_rows.groupBy("arrival_date", "shard_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("decoded")).alias("decoded"),
        F.count_if(~F.col("decoded")).alias("quarantined"),
        F.count_distinct("partition_key").alias("distinct_keys"),
    )


def first_copies(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps per-ID state: the earliest-arriving record of each payment and its copy count.

    Updated IDs are appended per micro-batch to a changelog; ``latest_state``
    reads the final state from it.
    """
    decoded = decoded_stream(records).filter(
        F.col("decode_ok") & F.col("transaction_id").isNotNull()
    )
    state = decoded.groupBy("transaction_id").agg(
        F.min(F.struct("arrival_ts", "sequence_number")).alias("first"),
        F.count("*").alias("copies"),
    )
    rows = state.select(
        "transaction_id",
        F.col("first.sequence_number").alias("sequence_number"),
        F.col("first.arrival_ts").alias("arrival_ts"),
        "copies",
    )
    writer = rows.writeStream.outputMode("update").foreachBatch(changelog_writer(path))
    return start(writer, checkpoint, trigger)


def late_records(
    records: DataFrame,
    path: str,
    checkpoint: str,
    max_delay_seconds: int = 3600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Appends records that arrived more than ``max_delay_seconds`` after the payment."""
    decoded = decoded_stream(records).filter(F.col("decode_ok"))
    ts = _parsed_ts()
    gap = F.unix_micros("arrival_ts") - F.unix_micros(ts)
    late = decoded.filter(ts.isNotNull() & (gap > F.lit(max_delay_seconds * 1_000_000))).select(
        "sequence_number",
        "transaction_id",
        ts.alias("transaction_ts"),
        "arrival_ts",
        F.floor(gap / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )
    return start(late.writeStream.format("parquet"), checkpoint, trigger, path)


def customer_windows(
    records: DataFrame,
    path: str,
    checkpoint: str,
    window: str = "1 minute",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps per (customer, event-time window) state: the distinct payments and merchants.

    No watermark: a record counts however late it arrives, so the state
    keeps every window. Updated windows are appended to a changelog.
    """
    decoded = decoded_stream(records)
    ts = _parsed_ts()
    usable = decoded.filter(
        F.col("decode_ok")
        & F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & (F.col("customer_id") != "")
        & ts.isNotNull()
    ).withColumn("event_ts", ts)
    state = usable.groupBy("customer_id", F.window("event_ts", window).alias("w")).agg(
        F.collect_set("transaction_id").alias("ids"),
        F.collect_set("merchant_id").alias("merchant_ids"),
    )
    rows = state.select(
        "customer_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "ids",
        "merchant_ids",
    )
    writer = rows.writeStream.outputMode("update").foreachBatch(changelog_writer(path))
    return start(writer, checkpoint, trigger)


def velocity_windows(changelog: DataFrame, min_count: int = 5) -> DataFrame:
    """Windows whose final state holds at least ``min_count`` distinct payments."""
    final = latest_state(changelog, ["customer_id", "window_start"])
    return final.filter(F.size("ids") >= min_count).select(
        "customer_id",
        "window_start",
        "window_end",
        F.size("ids").cast("long").alias("transactions"),
        F.size("merchant_ids").cast("long").alias("merchants"),
    )
