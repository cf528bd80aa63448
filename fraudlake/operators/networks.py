"""Fraud that shows only across payments: points of compromise and linked customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.components import connected_components


def compromised_merchants(features: DataFrame, days: int = 7) -> DataFrame:
    """Merchants whose customers suffer fraud elsewhere within ``days`` of first paying there.

    Time is cut into buckets of ``days``. The fraud that follows an exposure
    lies in the same bucket or the next one, where any later, respectively
    any early enough, payment will do. So each customer and bucket needs only
    the latest and earliest fraud at two different merchants, and no exposure
    meets every payment of its customer.

    ``lift`` compares a merchant's share of victims with the share over all
    merchants, and is null when there are no victims at all. The merchant
    counts are checkpointed, as both their rows and their totals are needed.
    """
    length = days * 86_400_000_000
    rows = features.where("customer_id <> ''").select(
        "customer_id",
        F.coalesce("merchant_id", F.lit("")).alias("merchant_id"),
        F.unix_micros("transaction_ts").alias("at"),
        F.coalesce("is_fraud", F.lit(False)).alias("is_fraud"),
    )
    exposed = (
        rows.where("not is_fraud and merchant_id <> ''")
        .groupBy("customer_id", "merchant_id")
        .agg(F.min("at").alias("since"))
        .withColumn("bucket", F.floor(F.col("since") / length))
    )
    fraud = (
        rows.where("is_fraud")
        .groupBy("customer_id", F.floor(F.col("at") / length).alias("bucket"), "merchant_id")
        .agg(F.max("at").alias("last"), F.min("at").alias("first"))
    )
    later = _two_merchants(fraud, F.desc("last"), "last", "same")
    early = _two_merchants(fraud, F.asc("first"), "first", "next").withColumn("bucket", F.col("bucket") - 1)
    elsewhere = "exists({0}, f -> f.merchant_id <> merchants.merchant_id and {1})"
    judged = (
        exposed.alias("merchants")
        .join(later, ["customer_id", "bucket"], "left")
        .join(early, ["customer_id", "bucket"], "left")
        .select(
            "merchants.merchant_id",
            (
                F.coalesce(F.expr(elsewhere.format("same", "f.at > since")), F.lit(False))
                | F.coalesce(F.expr(elsewhere.format("next", f"f.at <= since + {length}")), F.lit(False))
            ).alias("victim"),
        )
    )
    counts = (
        judged.groupBy("merchant_id")
        .agg(F.count("*").alias("exposed_customers"), F.count_if("victim").alias("victims"))
        .checkpoint()
    )
    total = counts.agg(F.sum("victims") / F.sum("exposed_customers")).first()[0]
    share = F.col("victims") / F.col("exposed_customers")
    lift = share / F.lit(total) if total else F.lit(None).cast("double")
    return counts.withColumns({"victim_share": share, "lift": lift})


def _two_merchants(fraud: DataFrame, order, at: str, name: str) -> DataFrame:
    """The first two merchants in ``order`` for each customer and bucket, as an array ``name``."""
    place = F.row_number().over(Window.partitionBy("customer_id", "bucket").orderBy(order, "merchant_id"))
    return (
        fraud.withColumn("place", place)
        .where("place <= 2")
        .groupBy("customer_id", "bucket")
        .agg(F.collect_list(F.struct("merchant_id", F.col(at).alias("at"))).alias(name))
    )


def linked_customer_rings(processed: DataFrame, shared: tuple[str, ...] = ("account_id", "device_fingerprint")) -> DataFrame:
    """Customers connected, through chains of any length, by a common value in a ``shared`` column.

    Every customer is linked with the smallest one that uses the same account
    or device, so a value that many use gives one link for each of them, not
    one for each pair. Null and empty values link nobody.
    """
    uses = (
        processed.where("customer_id <> ''")
        .groupBy("customer_id", *shared)
        .agg(F.count("*").alias("payments"), F.count_if("is_fraud").alias("fraud"))
        .checkpoint()
    )
    values = reduce(
        DataFrame.unionByName,
        (uses.select("customer_id", F.lit(c).alias("kind"), F.col(c).alias("value")) for c in shared),
    )
    values = values.where("value <> ''").distinct()
    smallest = values.groupBy("kind", "value").agg(F.min("customer_id").alias("b"))
    links = values.join(smallest, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b")
    reached = connected_components(links)
    members = reached.unionByName(reached.select(F.col("component").alias("node"), "component").distinct())
    customers = uses.groupBy("customer_id").agg(F.sum("payments").alias("payments"), F.sum("fraud").alias("fraud"))
    members = members.withColumnsRenamed({"node": "customer_id", "component": "ring_id"})
    rings = (
        members.join(customers, "customer_id")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_customers"),
            F.sum("payments").alias("ring_transactions"),
            F.sum("fraud").alias("ring_fraud_labelled"),
        )
    )
    return members.join(rings, "ring_id").select(
        "customer_id", "ring_id", "ring_customers", "ring_transactions", "ring_fraud_labelled"
    )
