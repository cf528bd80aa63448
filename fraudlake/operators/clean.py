"""Cleaning operators of the processed zone: parse, deduplicate, drop incomplete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.timestamps import parse_iso_utc
from fraudlake.schemas import PARTITION_COLUMNS

# Columns a processed row must have: a payment without them cannot be used.
REQUIRED_FOR_CLEANING = ("transaction_id", "customer_id", "amount")
# Scoring also needs the payment time.
REQUIRED_FOR_SCORING = REQUIRED_FOR_CLEANING + ("transaction_ts",)
# Columns that decide between otherwise equal copies. Those that most reports
# read come first and the widest comes last, so few reports have to read it.
TIE_COLUMNS = (
    "customer_id",
    "amount",
    "country_code",
    "registered_country",
    "is_online",
    "customer_risk_tier",
    "is_fraud",
    "fraud_type",
    "merchant_id",
    "merchant_category",
    "account_id",
    "currency",
    "device_type",
    "device_fingerprint",
)


def parse_timestamp(df: DataFrame, col: str = "transaction_ts") -> DataFrame:
    """Replaces ISO-8601 text with a UTC timestamp; text that does not parse becomes null."""
    return df.withColumn(col, parse_iso_utc(col))


def is_complete(df: DataFrame | None = None) -> Column:
    """True when a copy has the customer and the amount (empty text and NaN count)."""
    return F.col("customer_id").isNotNull() & F.col("amount").isNotNull()


def copy_order(columns: Sequence[str], keys: Sequence[str], ts: str = "transaction_ts") -> list[Column]:
    """Preference order among copies of one payment, best first.

    Complete copies first, then the earliest parsed time with nulls last,
    then the earliest arrival date. The remaining columns only break the
    ties that are left, in the order of ``TIE_COLUMNS``, so the kept copy is
    repeatable, also for a caller that reads only the first of them. Every
    non-key column appears under its own name, so the row can be rebuilt.
    """
    ranks = {c: i for i, c in enumerate(TIE_COLUMNS)}
    order = [
        F.when(is_complete(), 0).otherwise(1).alias("_incomplete"),
        F.col(ts).isNull().cast("int").alias("_ts_missing"),
        F.col(ts),
    ]
    order += [F.col(c) for c in PARTITION_COLUMNS if c in columns]
    rest = [c for c in columns if c not in keys and c != ts and c not in PARTITION_COLUMNS]
    order += [F.col(c) for c in sorted(rest, key=lambda c: ranks.get(c, len(ranks)))]
    return order


def columns_to_clean(columns: Sequence[str]) -> list[str]:
    """What cleaning must read to give ``columns`` the values of the processed zone.

    Copies that tie are told apart column by column, so a report needs the tie
    columns up to the last one it uses and none after it.
    """
    last = max((TIE_COLUMNS.index(c) for c in columns if c in TIE_COLUMNS), default=0)
    return [*dict.fromkeys((*REQUIRED_FOR_SCORING, *PARTITION_COLUMNS, *TIE_COLUMNS[: last + 1]))]


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    ts: str = "transaction_ts",
) -> DataFrame:
    """Keeps the best copy (see ``copy_order``) of each key, across all dates.

    Planned as ``row_number() == 1`` over the key: Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle, so each map task keeps only its
    best row per key and a key with very many copies moves one row per task,
    never the whole group. The order is total up to identical rows, so the
    kept copy is repeatable.
    """
    keys = list(keys)
    order = [o.asc_nulls_first() for o in copy_order(df.columns, keys, ts)]
    ranked = df.withColumn("_copy_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col("_copy_rank") == 1).drop("_copy_rank")


def drop_incomplete(df: DataFrame, cols: Sequence[str] = REQUIRED_FOR_CLEANING) -> DataFrame:
    """Drops rows with a null in any of ``cols``; NaN and empty text stay."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_unscorable(df: DataFrame) -> DataFrame:
    """``drop_incomplete`` that also requires a parsed payment time."""
    return drop_incomplete(df, REQUIRED_FOR_SCORING)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The processed zone's rows: parse, keep one copy per ID, drop incomplete rows.

    Null IDs are dropped before deduplication: they would all shuffle to one
    task and never survive the null filter anyway.
    """
    return (
        raw.filter(F.col("transaction_id").isNotNull())
        .transform(parse_timestamp)
        .transform(deduplicate)
        .transform(drop_incomplete)
    )


def replicate(df: DataFrame, count: str, chunk: int = 100_000) -> DataFrame:
    """Repeats each row ``count`` times (rows with 0 vanish).

    Counts are cut into chunks of at most ``chunk`` copies, and the chunks are
    spread over the shuffle partitions before they are expanded, so one huge
    count is produced by many tasks and no row ever holds an array
    proportional to it.
    """
    n, size = F.col(count).cast("long"), F.lit(chunk).cast("long")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    last = F.floor((n - 1) / size).cast("long")
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.filter(n > 0).withColumn("_chunk", F.explode(F.sequence(zero, last))).repartition(partitions)
    copies = F.sequence(one, F.least(size, n - F.col("_chunk") * size))
    return chunks.withColumn("_i", F.explode(copies)).drop("_chunk", "_i", count)


def stage_counts(raw: DataFrame) -> DataFrame:
    """Row and column counts of the raw, processed and feature zones, with drop counts.

    Computed from one row per transaction ID, without materialising either
    zone: an ID has a kept copy when any copy is complete, and the kept copy
    has no parsed time when no complete copy has one.
    """
    from fraudlake.schemas import FEATURES, PROCESSED, RAW

    parsed = parse_iso_utc("transaction_ts")
    complete = is_complete()
    per_id = raw.groupBy("transaction_id").agg(
        F.count("*").alias("n"),
        F.max(complete).alias("has_complete"),
        F.max(complete & parsed.isNotNull()).alias("has_scorable"),
    )
    kept = F.col("transaction_id").isNotNull() & F.col("has_complete")
    totals = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(kept).alias("processed"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("kept_id_rows"),
        F.count_if(kept & ~F.col("has_scorable")).alias("unscorable"),
    )
    zero = F.lit(0).cast("long")
    stages = F.array(
        F.struct(
            F.lit("raw").alias("stage"),
            F.col("rows").cast("long").alias("row_count"),
            F.lit(len(RAW.fields)).alias("column_count"),
            zero.alias("dropped_duplicates"),
            zero.alias("dropped_incomplete"),
            zero.alias("dropped_unscorable"),
        ),
        F.struct(
            F.lit("processed").alias("stage"),
            F.col("processed").cast("long").alias("row_count"),
            F.lit(len(PROCESSED.fields)).alias("column_count"),
            (F.col("kept_id_rows") - F.col("processed")).cast("long").alias("dropped_duplicates"),
            (F.col("rows") - F.col("kept_id_rows")).cast("long").alias("dropped_incomplete"),
            zero.alias("dropped_unscorable"),
        ),
        F.struct(
            F.lit("features").alias("stage"),
            (F.col("processed") - F.col("unscorable")).cast("long").alias("row_count"),
            F.lit(len(FEATURES.fields)).alias("column_count"),
            zero.alias("dropped_duplicates"),
            zero.alias("dropped_incomplete"),
            F.col("unscorable").cast("long").alias("dropped_unscorable"),
        ),
    )
    return totals.select(F.inline(stages))


QUARANTINE_COLUMNS = ("reason", "transaction_id", "transaction_ts", "year", "month", "day")


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that does not reach the feature zone, with the reason.

    ``null_id``: no transaction ID. ``incomplete``: no copy of the ID has a
    customer and an amount. ``duplicate``: another copy was kept.
    ``unparseable_ts``: the kept copy, whose time did not parse.

    Rows are first joined with the number of rows of their ID (counted
    map-side from the ID column alone). An ID with a single row needs no
    comparison, which leaves one shuffle of the rows for the common case.
    Only IDs with several rows go on: identical rows are collapsed into one
    row with a count, the kept copy of each ID is found by a partial
    minimum over the preference order, and the output is expanded from the
    counts, so an ID with very many copies never becomes one large group.
    """
    columns = raw.columns
    keys = ["transaction_id"]
    parsed = raw.withColumn("_parsed_ts", parse_iso_utc("transaction_ts"))
    per_id = (
        parsed.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count("*").alias("_rows"))
    )
    counted = parsed.join(per_id, "transaction_id", "left")
    output = [c for c in QUARANTINE_COLUMNS if c != "reason"]

    single = counted.filter(F.col("_rows").isNull() | (F.col("_rows") == 1))
    reason = (
        F.when(F.col("transaction_id").isNull(), F.lit("null_id"))
        .when(~is_complete(), F.lit("incomplete"))
        .when(F.col("_parsed_ts").isNull(), F.lit("unparseable_ts"))
    )
    singles = single.select(reason.alias("reason"), *output).filter(F.col("reason").isNotNull())

    several = counted.filter(F.col("_rows") > 1).drop("_rows")
    contents = several.groupBy(*several.columns).agg(F.count("*").alias("_copies"))
    order_cols = [c if c != "transaction_ts" else "_parsed_ts" for c in columns]

    def order_struct() -> Column:
        return F.struct(*copy_order(order_cols, keys, "_parsed_ts"), F.col("transaction_ts").alias("_text"))

    kept = contents.groupBy("transaction_id").agg(F.min(order_struct()).alias("_kept"))
    joined = contents.join(kept, "transaction_id", "inner")
    copies = F.col("_copies")
    is_kept = order_struct().eqNullSafe(F.col("_kept"))

    def out(reason: str, n: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), n.cast("long").alias("n"))

    outcomes = (
        F.when(F.col("_kept._incomplete") == 1, F.array(out("incomplete", copies)))
        .when(
            is_kept & F.col("_kept._parsed_ts").isNull(),
            F.array(out("unparseable_ts", F.lit(1)), out("duplicate", copies - 1)),
        )
        .when(is_kept, F.array(out("duplicate", copies - 1)))
        .otherwise(F.array(out("duplicate", copies)))
    )
    counted_out = joined.select(*output, F.inline(outcomes))
    repeated = replicate(counted_out, "n").select(*QUARANTINE_COLUMNS)
    return singles.select(*QUARANTINE_COLUMNS).unionByName(repeated)
