"""Devices and accounts that several customers use within minutes of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USE = ["sequence_number", "shared", "shared_value", "customer_id", "arrival_ts"]
AFTER_ALL = 2**63 - 1


def shared_uses(uses: DataFrame, minutes: int = 10) -> DataFrame:
    """The uses of a device or account that another customer used at most ``minutes`` before.

    ``uses`` holds ``sequence_number, shared`` (the kind), ``shared_value,
    customer_id, arrival_ts``; copies of a sequence number count once. Returns
    the use with ``other_customers``, how many others used the value in that
    time, and ``last_sequence_number``, the latest of their uses.

    No pairs are formed. A customer's uses of a value, each lasting for
    ``minutes``, are joined into stretches; a running count of their starts and
    ends says how many customers are active at a use. A busy value is worked
    through in pieces of an hour or more, each of which also gets the uses that
    reach into it.
    """
    reach = minutes * 60_000_000
    width = max(3_600_000_000, reach)
    own_piece = F.floor(F.col("at") / width)
    pieces = F.array_distinct(F.array(own_piece, F.floor((F.col("at") + reach) / width)))
    placed = (
        uses.dropDuplicates(["sequence_number", "shared"])
        .withColumn("at", F.unix_micros("arrival_ts"))
        .select("*", F.explode(pieces).alias("piece"))
    )
    value = Window.partitionBy("shared", "shared_value", "piece")
    order = value.orderBy("at", "sequence_number")
    own = Window.partitionBy("shared", "shared_value", "piece", "customer_id").orderBy("at", "sequence_number")
    # where the customer changes, the use before is the latest of another customer until the next change
    changed = F.when(F.lag("customer_id").over(order) != F.col("customer_id"), F.lag("sequence_number").over(order))
    known = placed.select(
        *USE,
        "at",
        "piece",
        F.coalesce(F.lag("at").over(own) >= F.col("at") - reach, F.lit(False)).alias("active"),
        F.coalesce(F.lead("at").over(own) > F.col("at") + reach, F.lit(True)).alias("ends"),
        changed.alias("changed"),
    ).withColumn("last_sequence_number", F.last("changed", ignorenulls=True).over(order))
    start = F.struct("at", F.col("sequence_number").alias("place"), (~F.col("active")).cast("int").alias("step"))
    end = F.struct((F.col("at") + reach).alias("at"), F.lit(AFTER_ALL).alias("place"), F.lit(-1).alias("step"))
    steps = known.select(
        *USE,
        "piece",
        "active",
        "last_sequence_number",
        F.explode(F.when(F.col("ends"), F.array(start, end)).otherwise(F.array(start))).alias("event"),
    )
    before = value.orderBy("event.at", "event.place").rowsBetween(Window.unboundedPreceding, -1)
    others = F.coalesce(F.sum("event.step").over(before), F.lit(0)) - F.col("active").cast("int")
    counted = steps.withColumn("other_customers", others.cast("long"))
    is_use = (F.col("event.place") != AFTER_ALL) & (F.floor(F.col("event.at") / width) == F.col("piece"))
    return counted.where(is_use & (F.col("other_customers") > 0)).select(*USE, "other_customers", "last_sequence_number")
