"""Declared schemas of every table and zone.

Readers always pass one of these schemas, so that Spark never infers types:
inference would turn the zero-padded arrival partitions (``"03"``) into
integers and would scan the data twice.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen fields of one payment, in table order.
TRANSACTION_FIELDS = (
    "transaction_id",
    "customer_id",
    "account_id",
    "merchant_id",
    "merchant_category",
    "amount",
    "currency",
    "transaction_ts",
    "country_code",
    "registered_country",
    "is_online",
    "device_type",
    "device_fingerprint",
    "customer_risk_tier",
    "fraud_type",
    "is_fraud",
)

# The fifteen content columns: everything but the transaction ID.
CONTENT_FIELDS = TRANSACTION_FIELDS[1:]

# Arrival-date partitions of the raw, processed and feature zones.
PARTITION_COLUMNS = ("year", "month", "day")

_TYPES = {
    "amount": DoubleType(),
    "is_online": BooleanType(),
    "is_fraud": BooleanType(),
}

# Derived feature columns, in the order the feature job appends them.
FEATURE_COLUMNS = (
    "transaction_hour",
    "night_transaction_flag",
    "foreign_transaction_flag",
    "high_amount_flag",
    "high_risk_customer_flag",
    "online_transaction_flag",
    "fraud_risk_score",
    "fraud_risk_band",
)

# The five rule flags, in score order: night, foreign, high amount, high risk, online.
FLAG_COLUMNS = FEATURE_COLUMNS[1:6]


def _transaction(ts_type) -> list[StructField]:
    fields = []
    for name in TRANSACTION_FIELDS:
        if name == "transaction_ts":
            fields.append(StructField(name, ts_type, True))
        else:
            fields.append(StructField(name, _TYPES.get(name, StringType()), True))
    return fields


def _partitions() -> list[StructField]:
    return [StructField(name, StringType(), True) for name in PARTITION_COLUMNS]


# A payment as produced and streamed: the timestamp is still ISO text.
TRANSACTION = StructType(_transaction(StringType()))

# Raw zone: landed payments plus the arrival-date partitions.
RAW = StructType(_transaction(StringType()) + _partitions())

# Processed zone: the raw columns with the timestamp parsed.
PROCESSED = StructType(_transaction(TimestampType()) + _partitions())

# Feature zone: processed columns plus the eight derived ones.
FEATURES = StructType(
    PROCESSED.fields
    + [StructField(name, IntegerType(), False) for name in FEATURE_COLUMNS[:-1]]
    + [StructField("fraud_risk_band", StringType(), False)]
)

CUSTOMER_MASTER = StructType(
    [
        StructField("customer_id", StringType(), True),
        StructField("full_name", StringType(), True),
        StructField("email", StringType(), True),
        StructField("registered_country", StringType(), True),
        StructField("risk_tier", StringType(), True),
        StructField("kyc_status", StringType(), True),
        StructField("account_open_date", DateType(), True),
    ]
)

ACCOUNT_MASTER = StructType(
    [
        StructField("account_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("account_type", StringType(), True),
        StructField("account_status", StringType(), True),
        StructField("balance", DoubleType(), True),
        StructField("currency", StringType(), True),
    ]
)

MERCHANT_MASTER = StructType(
    [
        StructField("merchant_id", StringType(), True),
        StructField("merchant_name", StringType(), True),
        StructField("merchant_category", StringType(), True),
        StructField("country_code", StringType(), True),
    ]
)

# The transaction stream as a consumer reads it: one row per delivered record.
STREAM_RECORDS = StructType(
    [
        StructField("sequence_number", LongType(), True),
        StructField("shard_id", StringType(), True),
        StructField("partition_key", StringType(), True),
        StructField("data", StringType(), True),
        StructField("arrival_ts", TimestampType(), True),
    ]
)

# Labelled batch files: one row per file, the body one JSON array of payments.
TRANSACTION_BATCHES = StructType(
    [
        StructField("batch_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("body", StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "raw_transactions": RAW,
    "customer_master": CUSTOMER_MASTER,
    "account_master": ACCOUNT_MASTER,
    "merchant_master": MERCHANT_MASTER,
    "stream_records": STREAM_RECORDS,
    "transaction_batches": TRANSACTION_BATCHES,
}

# The first column of each master table is its key.
MASTER_KEYS = {
    "customer_master": "customer_id",
    "account_master": "account_id",
    "merchant_master": "merchant_id",
}
