"""A customer's attributes as they were at any time, rebuilt from the payments that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("registered_country", "customer_risk_tier")
BUCKET_SECONDS = 86_400


def _latest(column: str, order: str):
    """The last non-null value of ``column`` by ``order``, as a grouped aggregate."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct(order, column)))[column].alias(column)


def attribute_values(features: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The attributes valid at each time at which a customer paid.

    An attribute's value at a time is the one on the latest payment up to then
    that has one; of payments at the same time the greatest ``transaction_id``
    counts. Payments without a customer are left out. Returns ``customer_id,
    transaction_ts``, the attributes, ``payments`` (at that time), ``bucket``
    and ``changed_at``: when the values last changed within the bucket, null
    where they did so before it.

    Each bucket of a customer's time is worked through by itself and receives
    the values carried from the buckets before it, so no task sorts all
    payments of a busy customer.
    """
    times = (
        features.where("customer_id <> ''")
        .groupBy("customer_id", "transaction_ts")
        .agg(*[_latest(c, "transaction_id") for c in ATTRIBUTES], F.count("*").alias("payments"))
        .withColumn("bucket", F.floor(F.unix_micros("transaction_ts") / (bucket_seconds * 1_000_000)))
    )
    before = Window.partitionBy("customer_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = times.groupBy("customer_id", "bucket").agg(*[_latest(c, "transaction_ts") for c in ATTRIBUTES]).select(
        "customer_id",
        "bucket",
        F.struct(*[F.last(c, ignorenulls=True).over(before).alias(c) for c in ATTRIBUTES]).alias("carried"),
        (F.row_number().over(Window.partitionBy("customer_id").orderBy("bucket")) == 1).alias("first_bucket"),
    )
    inside = Window.partitionBy("customer_id", "bucket").orderBy("transaction_ts")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    values = times.join(carried, ["customer_id", "bucket"]).withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), f"carried.{c}") for c in ATTRIBUTES}
    )
    now = F.struct(*ATTRIBUTES)
    opens = F.row_number().over(inside) == 1
    changed = F.when(opens, F.col("first_bucket") | ~now.eqNullSafe(F.col("carried"))).otherwise(
        ~now.eqNullSafe(F.lag(now).over(inside))
    )
    return values.withColumn("changed", F.when(changed, F.col("transaction_ts"))).select(
        "customer_id",
        "transaction_ts",
        *ATTRIBUTES,
        "payments",
        "bucket",
        F.last("changed", ignorenulls=True).over(so_far).alias("changed_at"),
    )


def attribute_history(features: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The spans of time in which a customer's attributes stayed the same.

    Returns ``customer_id, valid_from, valid_to`` (null for the last span), the
    attributes and ``payments``, how many fall into the span. Spans of a
    customer leave no gap and do not overlap.
    """
    values = attribute_values(features, bucket_seconds)
    # one row per change, and one for what a bucket adds to the span that was open at its start
    parts = values.groupBy("customer_id", "bucket", "changed_at", *ATTRIBUTES).agg(F.sum("payments").alias("payments"))
    order = Window.partitionBy("customer_id").orderBy("bucket", F.asc_nulls_first("changed_at"))
    spans = (
        parts.withColumn("valid_from", F.last("changed_at", ignorenulls=True).over(order))
        .groupBy("customer_id", "valid_from", *ATTRIBUTES)
        .agg(F.sum("payments").alias("payments"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return spans.select("customer_id", "valid_from", following.alias("valid_to"), *ATTRIBUTES, "payments")


def with_valid_attributes(features: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Payments with ``valid_<attribute>`` columns: the values valid at their time, null without a customer."""
    names = {c: F.col(c).alias(f"valid_{c}") for c in ATTRIBUTES}
    values = attribute_values(features, bucket_seconds).select("customer_id", "transaction_ts", *names.values())
    return features.join(values, ["customer_id", "transaction_ts"], "left")
