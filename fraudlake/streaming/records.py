"""Stream records: decoding, encoding and the stream source.

A record is one JSON object. Every field is first read as text, so a value
of an unexpected type never makes a well-formed record look broken; typed
fields are then cast one by one. A record decodes when its text is exactly
one JSON object (``{}`` included); empty text, text cut short and other
broken JSON do not.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from fraudlake.functions.timestamps import date_partitions, utc_date
from fraudlake.schemas import STREAM_RECORDS, TRANSACTION, TRANSACTION_FIELDS

CORRUPT = "_corrupt_record"
# The sixteen payment fields read as text, plus Spark's corrupt-record column.
TEXT_FIELDS = StructType(
    [StructField(name, StringType(), True) for name in TRANSACTION_FIELDS]
    + [StructField(CORRUPT, StringType(), True)]
)
_TYPED = {f.name: f.dataType for f in TRANSACTION.fields}

# Error labels of undecodable records.
EMPTY_RECORD = "empty_record"
MALFORMED_JSON = "malformed_json"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_record(data) -> Column:
    """The record's fields as text, with the corrupt-record column."""
    options = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    return F.from_json(_col(data), TEXT_FIELDS, options)


def is_one_json_value(data, opening: str) -> Column:
    """True when the text is one JSON value that begins with ``opening``, white space aside.

    The text is read as the first of two array elements. A second value, an
    unfinished one or anything after it changes the array, so none of them
    passes; white space and line breaks round the value do. The other element
    is the text's own digest, which the text cannot hold and so not imitate.
    """
    end = F.md5(_col(data))
    wrapped = F.concat(F.lit("["), _col(data), F.lit(',"'), end, F.lit('"]'))
    values = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})
    found = (F.size(values) == 2) & (F.get(values, F.lit(1)) == end)
    return F.coalesce(found & F.get(values, F.lit(0)).startswith(opening), F.lit(False)) & F.coalesce(
        F.regexp_like(_col(data), F.lit(rf"^[ \t\r\n]*\{opening}")), F.lit(False)
    )


def is_json_object(data) -> Column:
    """True when the text is exactly one JSON object."""
    return is_one_json_value(data, "{")


def one_line(data) -> Column:
    """A JSON value without line breaks, which may only stand between its tokens.

    Breaks at the ends are dropped and those inside become spaces; a value on
    one line stays as it is, byte for byte.
    """
    return F.regexp_replace(F.regexp_replace(_col(data), r"^[\r\n]+|[\r\n]+$", ""), r"[\r\n]+", " ")


def error_type(data) -> Column:
    """Label of an undecodable record: empty text or broken JSON."""
    text = F.regexp_replace(_col(data), r"[ \t\r\n]+", "")
    return F.when(F.coalesce(text == "", F.lit(True)), F.lit(EMPTY_RECORD)).otherwise(
        F.lit(MALFORMED_JSON)
    )


def typed_field(parsed: Column, name: str) -> Column:
    """Field ``name`` of a text-parsed record, cast to its payment type."""
    text = parsed.getField(name)
    kind = _TYPED[name]
    if isinstance(kind, DoubleType):
        # a bare NaN or Infinity token comes through as its quoted name
        return F.regexp_replace(text, '^"(.*)"$', "$1").try_cast(DoubleType())
    if isinstance(kind, BooleanType):
        lowered = F.lower(text)
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    return text


def decode_records(records: DataFrame, data: str = "data") -> DataFrame:
    """Adds ``decode_ok`` and the sixteen payment fields (all null when not decoded)."""
    with_parsed = records.withColumn("_parsed", parse_record(data))
    ok = is_json_object(data)
    fields = {
        name: F.when(F.col("decode_ok"), typed_field(F.col("_parsed"), name)).cast(_TYPED[name])
        for name in TRANSACTION_FIELDS
    }
    return with_parsed.withColumn("decode_ok", ok).withColumns(fields).drop("_parsed")


def arrival_partitions(ts: str = "arrival_ts") -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` of a timestamp's UTC date."""
    return date_partitions(utc_date(ts))


_NON_FINITE_AMOUNT = re.escape('"amount":"') + "(NaN|Infinity|-Infinity)" + re.escape('"')


def encode_stream_records(tx: DataFrame) -> DataFrame:
    """Producer side: one JSON line per payment, keyed by its customer.

    ``value`` holds exactly the sixteen fields, nulls written as null. A
    non-finite amount is written as a bare ``NaN``/``Infinity`` token, which
    JSON decoders with non-numeric support (Python's, Spark's) read back as
    the number. Line breaks inside text are escaped, so a value is one line.
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in TRANSACTION_FIELDS]), {"ignoreNullFields": "false"}
    )
    value = F.regexp_replace(value, _NON_FINITE_AMOUNT, '"amount":$1')
    key = F.when(
        F.col("customer_id").isNull() | (F.col("customer_id") == ""), F.lit("NO-CUSTOMER")
    ).otherwise(F.col("customer_id"))
    return tx.select(key.alias("key"), value.alias("value"))


# Formats of Spark's file source; their files hold the record columns themselves.
FILE_FORMATS = ("parquet", "json", "text", "csv", "orc")


def stream_source(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    schema: StructType = STREAM_RECORDS,
    options: dict | None = None,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Consumes the transaction stream from files or a message bus, continuously.

    Spark's file source reads folders and glob patterns; a single file is
    addressed as a one-file glob. Any other ``fmt`` is a connector with a
    layout of its own: ``options`` configure it, and ``columns`` gives the SQL
    expression over its columns for each record column, for example
    ``{"data": "CAST(value AS STRING)", "arrival_ts": "timestamp"}``. The
    sequence number has to differ between all records of all shards. Record
    columns without an expression are null.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in FILE_FORMATS:
        if path.endswith(".parquet"):
            path = path[:-1] + "[" + path[-1] + "]"
        return reader.schema(schema).load(path)
    if not columns or "sequence_number" not in columns:
        raise ValueError("a connector's records need an expression for their sequence_number")
    layout = [F.expr(columns.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in schema.fields]
    return reader.load(path).select(*layout)


def distinct_records(records: DataFrame, retention: str | None = None) -> DataFrame:
    """One row per sequence number: re-read copies of a record are dropped.

    The state store keeps every sequence number, so records may come in any
    order. With ``retention``, the time for which a bus holds records, it
    forgets those that the bus cannot deliver any more: copies share their
    arrival time, and records older than that behind the latest are dropped.
    """
    if retention is None:
        return records.dropDuplicates(["sequence_number"])
    return records.withWatermark("arrival_ts", retention).dropDuplicates(["sequence_number", "arrival_ts"])


# Raw zone as landed by the stream: the record text under arrival-date folders.
LANDED_TEXT = StructType(
    [StructField("value", StringType(), True)]
    + [StructField(c, StringType(), True) for c in ("year", "month", "day")]
)


def scan_landed(spark: SparkSession, raw_path: str) -> DataFrame:
    """The landed text and its arrival date; no rows when nothing has landed yet."""
    if spark.read.format("binaryFile").load(raw_path).select("path").isEmpty():
        return spark.createDataFrame([], LANDED_TEXT)
    return spark.read.schema(LANDED_TEXT).text(raw_path)


def read_landed(spark: SparkSession, raw_path: str) -> DataFrame:
    """The landed raw zone decoded into raw-zone rows (sixteen fields and the partitions).

    Fields are decoded exactly as on the stream, so a record reads the same
    whether it is scored live or cleaned in batch.
    """
    decoded = decode_records(scan_landed(spark, raw_path), data="value")
    return decoded.select(*TRANSACTION_FIELDS, "year", "month", "day")
