"""File sources and sinks of the zones.

All readers take a declared schema. Sinks keep nulls, microseconds and
zero-padded partitions, which Spark's writer defaults would lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fraudlake.schemas import PARTITION_COLUMNS, PROCESSED, RAW, TRANSACTION

# Microsecond ISO-8601 with offset, as payments are written.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# How a null field is written in CSV. Every other field is quoted, so an
# empty text is "" and stays distinct from null.
CSV_NULL = "\\N"
# A text that reads like the null mark is written with one more backslash.
_LIKE_NULL, _ESCAPED_NULL = r"^(\\+N)$", r"^\\(\\+N)$"


def _replace_texts(df: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.regexp_replace(f"`{c}`", pattern, by) for c in texts})


def scan_raw(spark: SparkSession, path: str, schema: StructType = RAW) -> DataFrame:
    """Raw zone: (gzip) JSON lines under ``year=/month=/day=`` folders.

    The schema declares the partitions as strings, so ``month=03`` stays "03".
    """
    return (
        spark.read.schema(schema).option("mode", "PERMISSIVE").json(path).select(*schema.fieldNames())
    )


def scan_processed(spark: SparkSession, path: str, schema: StructType = PROCESSED) -> DataFrame:
    """Processed or feature zone: partitioned Parquet, columns in schema order.

    Spark lists the partition columns last; the select restores the zone's order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed UTF-8 CSV with quoted fields, doubled inner quotes and line breaks."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _replace_texts(rows, _ESCAPED_NULL, "$1")


def scan_json_array(spark: SparkSession, path: str, schema: StructType = TRANSACTION) -> DataFrame:
    """Files that each hold one JSON array of payments."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def sink_parquet(
    df: DataFrame,
    path: str,
    partitioned: bool = True,
    dynamic: bool = False,
) -> None:
    """Writes Parquet partitioned by arrival date.

    By default the whole target is replaced. With ``dynamic`` only the
    partitions present in ``df`` are replaced and the others stay; Spark
    swaps the new partitions in one by one at job commit, so after a stop at
    that point a date can be missing until the job has run again.
    """
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partitioned:
        writer = writer.partitionBy(*PARTITION_COLUMNS)
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str) -> bool:
    """Overwrites a headed CSV folder; an empty ``df`` leaves the target untouched.

    Every field is quoted, so commas, quotes, line breaks and leading or
    trailing spaces survive; inner quotes are doubled. A null is written as
    ``CSV_NULL``, so it reads back as null while an empty text reads back as
    empty text. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    (
        _replace_texts(df, _LIKE_NULL, r"\\$1")
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return True


def sink_json(df: DataFrame, path: str) -> None:
    """Overwrites a folder of JSON lines with explicit nulls and microsecond UTC times."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )
