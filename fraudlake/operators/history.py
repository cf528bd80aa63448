"""Each payment against everything its customer did before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600
# What counts as new when a customer has never used it before, and the column that says so.
NEW_VALUES = {"merchant_id": "new_merchant", "country_code": "new_country", "device_fingerprint": "new_device"}


def _totals(amount: Column, rows: Column, last: Column, amounts: Column, over=None) -> list[Column]:
    """Payments, latest time, and sum and number of amounts, each perhaps over a window."""
    found = {"payments": F.sum(rows), "last": F.max(last), "total": F.sum(amount), "amounts": F.sum(amounts)}
    return [(value.over(over) if over is not None else value).alias(name) for name, value in found.items()]


def payment_history_features(features: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Model inputs that compare each payment with its customer's own past.

    The past holds the customer's payments at strictly earlier times, so later
    payments never change a row. Returns ``transaction_id, customer_id,
    previous_payments, seconds_since_previous, previous_mean_amount`` (null
    without a past; NaN amounts are left out) and ``new_merchant``,
    ``new_country`` and ``new_device``: whether the payment's value occurs
    nowhere in the past, null for a null value.

    A customer's time is cut into buckets. Inside a bucket running totals
    cover the earlier payments; all buckets before it come as one row of
    carried totals. No task therefore sorts all payments of a busy customer.
    First uses of a value are found by a grouped minimum and meet the payments
    by customer and time.
    """
    ts = F.unix_micros("transaction_ts")
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    rows = features.select(
        "transaction_id",
        "customer_id",
        *NEW_VALUES,
        ts.alias("ts"),
        F.floor(ts / (bucket_seconds * 1_000_000)).alias("bucket"),
        amount.alias("amount"),
    )
    one, counted = F.lit(1), F.when(F.col("amount").isNotNull(), 1).otherwise(0)

    buckets = rows.groupBy("customer_id", "bucket").agg(*_totals(F.col("amount"), one, F.col("ts"), counted))
    before = Window.partitionBy("customer_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        "customer_id",
        "bucket",
        F.struct(*_totals(F.col("total"), F.col("payments"), F.col("last"), F.col("amounts"), before)).alias("carried"),
    )
    earlier = Window.partitionBy("customer_id", "bucket").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    own = rows.select("*", F.struct(*_totals(F.col("amount"), one, F.col("ts"), counted, earlier)).alias("own"))
    known = own.join(carried, ["customer_id", "bucket"])

    values = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("value")) for i, c in enumerate(NEW_VALUES)]))
    first = (
        rows.select("customer_id", "ts", values.alias("v"))
        .where("v.value is not null")
        .groupBy("customer_id", "v")
        .agg(F.min("ts").alias("ts"))
        .groupBy("customer_id", "ts")
        .agg(F.collect_set("v").alias("first"))
    )

    def is_new(kind: int, column: str) -> Column:
        value = F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
        return F.when(F.col(column).isNotNull(), F.coalesce(F.array_contains("first", value), F.lit(False)))

    def both(name: str) -> Column:
        return F.coalesce(f"own.{name}", F.lit(0)) + F.coalesce(f"carried.{name}", F.lit(0))

    return known.join(first, ["customer_id", "ts"], "left").select(
        "transaction_id",
        "customer_id",
        both("payments").cast("long").alias("previous_payments"),
        ((F.col("ts") - F.coalesce("own.last", "carried.last")) / 1_000_000).alias("seconds_since_previous"),
        F.when(both("amounts") > 0, both("total") / both("amounts")).alias("previous_mean_amount"),
        *[is_new(kind, column).alias(name) for kind, (column, name) in enumerate(NEW_VALUES.items())],
    )
