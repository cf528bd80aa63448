"""Velocity bursts: runs of rapid payments by one customer.

A burst is a maximal run of a customer's payments, in time order, in which
each follows the previous one by at most ``gap``. Within one group that is
Spark's session window with the same gap: an event exactly ``gap`` after the
session's last event still joins it.

A plain per-customer session window would sort all of a customer's
payments in one task, so a customer holding a large share of the traffic
would stall the job. Instead payments are first grouped by customer and
time bucket (an hour by default), which spreads a busy customer over many
tasks. A segment found inside a bucket can only continue into the
neighbouring bucket if it lies within ``gap`` of the bucket's edge; only
those open segments (at most two per customer and bucket) are stitched
together by a second session window with a per-segment gap. All other
segments are already final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _interval(micros: Column) -> Column:
    return F.concat(micros.cast("string"), F.lit(" microseconds"))


def velocity_bursts(
    features: DataFrame,
    gap_seconds: float = 1.0,
    min_count: int = 5,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Bursts of at least ``min_count`` payments, compared with VELOCITY labels."""
    gap_us = int(round(gap_seconds * 1_000_000))
    bucket_us = int(bucket_seconds) * 1_000_000
    velocity = F.coalesce(F.col("is_fraud"), F.lit(False)) & (F.col("fraud_type") == "VELOCITY")
    rows = features.filter(F.col("transaction_ts").isNotNull()).select(
        "customer_id",
        "transaction_ts",
        "merchant_id",
        "amount",
        velocity.alias("velocity"),
        F.floor(F.unix_micros("transaction_ts") / F.lit(bucket_us)).alias("bucket"),
    )
    session = F.session_window("transaction_ts", f"{gap_us} microseconds")
    segments = rows.groupBy("customer_id", "bucket", session.alias("s")).agg(
        F.min("transaction_ts").alias("start_ts"),
        F.max("transaction_ts").alias("end_ts"),
        F.count("*").alias("transactions"),
        F.collect_set("merchant_id").alias("merchant_ids"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("velocity")).alias("velocity_labelled"),
    )
    bucket_start = F.col("bucket") * F.lit(bucket_us)
    is_open = (F.unix_micros("start_ts") - bucket_start < F.lit(gap_us)) | (
        bucket_start + F.lit(bucket_us) - F.unix_micros("end_ts") <= F.lit(gap_us)
    )
    # Open segments of a customer share one stitching group; every closed
    # segment is a group of its own, so one aggregation handles both.
    group = F.when(is_open, F.lit(None).cast("long")).otherwise(F.unix_micros("start_ts"))
    span = F.unix_micros("end_ts") - F.unix_micros("start_ts") + F.lit(gap_us)
    stitched = (
        # a closed segment stays as it is, so a short one is never a burst
        segments.filter(is_open | (F.col("transactions") >= min_count))
        .withColumn("group", group)
        .groupBy("customer_id", "group", F.session_window("start_ts", _interval(span)).alias("s"))
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("transactions").alias("transactions"),
            F.array_distinct(F.flatten(F.collect_list("merchant_ids"))).alias("merchant_ids"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("velocity_labelled").alias("velocity_labelled"),
        )
    )
    bursts = stitched.filter(F.col("transactions") >= min_count)
    return bursts.select(
        "customer_id",
        "start_ts",
        "end_ts",
        F.col("transactions").cast("long").alias("transactions"),
        F.size("merchant_ids").cast("long").alias("merchants"),
        "total_amount",
        F.col("velocity_labelled").cast("long").alias("velocity_labelled"),
    )


# Look-back windows of the velocity features, in seconds.
VELOCITY_WINDOWS = {"1h": 3600, "24h": 86400}


def customer_velocity_features(
    features: DataFrame, windows: dict[str, int] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Per payment: the customer's payments and money in each look-back window.

    A window covers ``[ts - length, ts]``, the payment itself and every
    payment of the same customer at the same time included. Time is cut into
    buckets as long as the window, so a window is the start of the payment's
    own bucket and the end of the one before. Both are running totals: the
    first over the bucket's payments in time order, the second, from the
    back, over the previous bucket's payments placed at the moment they leave
    the window. The work grows in proportion to the payments however busy a
    customer is, and nothing is ever subtracted, so a NaN or a huge amount
    does not outlast its window. Columns named in ``carry`` are passed
    through, so callers need no join back to the payments.
    """
    windows = windows or VELOCITY_WINDOWS
    keys = ["transaction_id", "customer_id", "transaction_ts"]
    extra = [c for c in carry if c not in keys]
    base = keys + ([] if "amount" in extra else ["amount"])
    micros = {seconds: seconds * 1_000_000 for seconds in sorted(windows.values(), reverse=True)}
    longest = max(windows.values())
    stays, at, amount = F.col("_stays"), F.col("_at"), F.col("amount")
    own = stays == 0
    placed = (
        features.filter(F.col("transaction_ts").isNotNull())
        .select(*base, *extra, F.explode(F.array(*[F.lit(n).cast("long") for n in (0, *micros.values())])).alias("_stays"))
        .withColumn("_at", F.unix_micros("transaction_ts") + stays)
        # a payment leaving a window is only counted, so it carries nothing else
        .withColumns({c: F.when(own, F.col(c)) for c in base + extra if c not in ("customer_id", "amount")})
    )
    metrics = {}
    for seconds, length in micros.items():
        # buckets that fit into the longest ones need no shuffle of their own
        sizes = sorted({longest, seconds}, reverse=True) if longest % seconds == 0 else [seconds]
        bucket = Window.partitionBy("customer_id", *[f"_bucket_{s}" for s in sizes])
        placed = placed.withColumns({f"_bucket_{s}": at - F.pmod(at, F.lit(micros[s])) for s in sizes})
        until = bucket.orderBy(at.asc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        since = bucket.orderBy(at.desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        leaving = stays == length
        placed = placed.withColumns(
            {
                f"_n_{seconds}": F.count_if(own).over(until) + F.count_if(leaving).over(since),
                f"_new_{seconds}": F.sum(F.when(own, amount)).over(until),
                f"_old_{seconds}": F.sum(F.when(leaving, amount)).over(since),
            }
        )
    for name, seconds in windows.items():
        new, old = F.col(f"_new_{seconds}"), F.col(f"_old_{seconds}")
        metrics[f"transactions_{name}"] = F.col(f"_n_{seconds}")
        metrics[f"amount_{name}"] = F.coalesce(new + old, new, old)
    return placed.filter(own).select(*keys, *extra, *[m.alias(name) for name, m in metrics.items()])
