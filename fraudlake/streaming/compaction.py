"""Packing the raw zone: few large files in place of the many small ones that each flush leaves."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.schemas import PARTITION_COLUMNS
from fraudlake.streaming.records import LANDED_TEXT

TARGET_BYTES = 128 * 1024 * 1024
REPORT = "year string, month string, day string, records long, files_before long, files_after long"
# Only a line feed ends a record, so that everything else in its text survives.
_LINES = {"lineSep": "\n"}


def _date_files(spark: SparkSession, zone: str) -> dict[tuple, tuple[int, int]]:
    """Data files and their bytes for each arrival date; contents are not read."""
    files = spark.read.format("binaryFile").load(zone)
    if files.select("path").isEmpty():
        return {}
    width = dict(zip(PARTITION_COLUMNS, (4, 2, 2)))
    date = [F.lpad(F.col(c).cast("string"), width[c], "0").alias(c) for c in PARTITION_COLUMNS]
    sizes = files.groupBy(*date).agg(F.count("path").alias("files"), F.sum("length").alias("bytes"))
    return {tuple(row[:3]): (row["files"], row["bytes"]) for row in sizes.collect()}


def _contents(lines: DataFrame) -> dict[tuple, tuple]:
    """Records of each arrival date and the sum of their hashes, which no order or file changes."""
    digest = F.sum(F.xxhash64("value").cast("decimal(38,0)"))
    return {tuple(row[:3]): tuple(row[3:]) for row in lines.groupBy(*PARTITION_COLUMNS).agg(F.count("*"), digest).collect()}


def compact_zone(spark: SparkSession, source: str, target: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write the gzipped JSON lines of ``source`` to the new folder ``target`` in files of about ``target_bytes``.

    Both hold ``year=/month=/day=`` folders. A date gets one file for each
    ``target_bytes`` that its files take now, never more than it has. Records
    are copied as text and each date's records are compared with the source,
    by number and content, before the function returns; a difference is an
    error. The source stays as it is, so its readers always see every date
    whole, and switch to ``target`` afterwards. After a stop, run again with
    another target.

    Returns one row per date: ``year, month, day, records, files_before,
    files_after``. What passes through Spark's driver is one row per date.
    """
    before = _date_files(spark, source)
    if not before:
        return spark.createDataFrame([], REPORT)
    plan, total = [], 0
    for date, (files, size) in sorted(before.items()):
        wanted = max(1, min(files, ceil(size / target_bytes)))
        plan.append((*date, total, wanted))
        total += wanted
    lines = spark.read.schema(LANDED_TEXT).options(**_LINES).text(source)
    slots = spark.createDataFrame(plan, "year string, month string, day string, first int, wanted int")
    # records of one file, and copies in several files, spread over all files of their date
    slot = F.col("first") + F.pmod(F.xxhash64("file", "value"), F.col("wanted")).cast("int")
    packed = (
        lines.select("*", F.col("_metadata.file_path").alias("file"))
        .join(F.broadcast(slots), list(PARTITION_COLUMNS))
        .select("value", *PARTITION_COLUMNS, slot.alias("slot"))
        .repartitionById(total, "slot")
        .drop("slot")
    )
    packed.write.partitionBy(*PARTITION_COLUMNS).options(compression="gzip", **_LINES).text(target)

    landed = _contents(lines)
    if _contents(spark.read.schema(LANDED_TEXT).options(**_LINES).text(target)) != landed:
        raise RuntimeError(f"{target} does not hold the records of {source}; keep the source")
    after = _date_files(spark, target)
    rows = [(*date, landed[date][0], before[date][0], after[date][0]) for date in sorted(landed)]
    return spark.createDataFrame(rows, REPORT)
