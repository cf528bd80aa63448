"""Account takeover on the stream: a device or account that another customer used minutes before."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlake.functions.timestamps import utc_date
from fraudlake.operators.sharing import shared_uses
from fraudlake.streaming.jobs import latest_state, start
from fraudlake.streaming.records import decode_records

USES = (
    "sequence_number long, shared string, shared_value string, customer_id string, arrival_ts timestamp, "
    "day date, batch long"
)
FOUND = (
    "sequence_number long, shared string, shared_value string, customer_id string, other_customers long, "
    "last_sequence_number long, batch long"
)


def record_uses(records: DataFrame) -> DataFrame:
    """Each record's use of a device and of an account, where it names them and a customer."""
    decoded = decode_records(records).where("decode_ok AND customer_id <> ''")
    kinds = {"device": "device_fingerprint", "account": "account_id"}
    used = F.array(*[F.struct(F.lit(kind).alias("shared"), F.col(c).alias("shared_value")) for kind, c in kinds.items()])
    return decoded.select(
        "sequence_number", "customer_id", "arrival_ts", utc_date("arrival_ts").alias("day"), F.inline(used)
    ).where("shared_value <> ''")


def shared_devices(
    records: DataFrame, path: str, checkpoint: str, minutes: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Deliver, as records arrive, those on a device or account that another customer just used.

    Each micro-batch files its uses by arrival day and then looks again at the
    values it touched, over its own days and the ones next to them. Records may
    therefore come in any order, and none stays in memory. ``read_shared``
    gives the newest finding of each record. Everything a batch writes is
    replaced when the batch runs again after a stop. ``minutes`` is at most a day.
    """
    if not 0 < minutes <= 1440:
        raise ValueError("minutes must lie between 1 and 1440")

    def write(rows: DataFrame, target: str, number: int, *partitions: str) -> None:
        writer = rows.withColumn("batch", F.lit(number)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch").parquet(target)

    def handle(batch: DataFrame, number: int) -> None:
        write(record_uses(batch), f"{path}/uses", number, "day")
        stored = batch.sparkSession.read.schema(USES).parquet(f"{path}/uses")
        new = stored.where(F.col("batch") == number)
        days = [row["day"] for row in new.select("day").distinct().collect()]
        if not days:
            return
        near = F.array(*[F.lit(day) for day in days])
        around = stored.where(F.exists(near, lambda day: F.abs(F.date_diff("day", day)) <= 1))
        touched = around.join(new.select("shared", "shared_value").distinct(), ["shared", "shared_value"], "left_semi")
        # the day before a batch's days only explains what follows: its own past may be missing here
        due = F.exists(near, lambda day: F.date_diff(utc_date("arrival_ts"), day).isin(0, 1))
        write(shared_uses(touched, minutes).where(due).drop("arrival_ts"), f"{path}/found", number)

    return start(records.writeStream.foreachBatch(handle), checkpoint, trigger)


def read_shared(spark: SparkSession, path: str) -> DataFrame:
    """The newest finding of each record and kind; no rows before anything was found."""
    try:
        found = spark.read.schema(FOUND).parquet(f"{path}/found")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], FOUND)
    return latest_state(found, ["sequence_number", "shared"])
