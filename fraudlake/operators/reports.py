"""Reports over the feature zone and the raw zone.

Each report is a grouped aggregation whose functions are all partial
(count, sum, min, max, avg), so Spark combines rows inside each map task
before the shuffle: a merchant or customer holding a large share of all
payments moves one partial row per task, never its rows. Where a report
needs a single total, it reads it as a scalar subquery instead of joining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.timestamps import arrival_date, parse_iso_utc, utc_date
from fraudlake.operators.features import NIGHT_END_HOUR, NIGHT_START_HOUR, band_of
from fraudlake.schemas import FLAG_COLUMNS, PARTITION_COLUMNS


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _fraud() -> Column:
    return _count_if(F.col("is_fraud"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def risk_band_summary(features: DataFrame) -> DataFrame:
    """Transactions, money and fraud labels per risk band."""
    return features.groupBy("fraud_risk_band").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        _fraud().alias("fraud_labelled"),
    )


def flag_combinations(features: DataFrame) -> DataFrame:
    """Rows and fraud labels per combination of the five flags, e.g. '01100'."""
    pattern = F.concat(*[F.col(c).cast("string") for c in FLAG_COLUMNS])
    return (
        features.groupBy(pattern.alias("pattern"))
        .agg(
            F.first("fraud_risk_score").alias("fraud_risk_score"),
            F.count("*").alias("transactions"),
            _fraud().alias("fraud_labelled"),
        )
        .select(
            "pattern",
            F.col("fraud_risk_score").cast("int").alias("fraud_risk_score"),
            "transactions",
            "fraud_labelled",
            (F.col("fraud_labelled") / F.col("transactions")).alias("fraud_rate"),
        )
    )


def _confusion_rules() -> list[tuple[str, Column]]:
    rules = [(c, F.col(c) == 1) for c in FLAG_COLUMNS]
    rules.append(("band_medium_or_high", F.col("fraud_risk_score") >= 2))
    rules.append(("band_high", F.col("fraud_risk_score") >= 4))
    return rules


def flag_label_confusion(features: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of each flag and band cut against the label.

    One pass computes the four counts of all seven rules; the single result
    row is then unpivoted, so no row is ever repeated per rule.
    """
    labelled = features.filter(F.col("is_fraud").isNotNull())
    fraud = F.col("is_fraud")
    aggs, names = [], []
    for i, (name, fired) in enumerate(_confusion_rules()):
        names.append(name)
        aggs += [
            F.count_if(fired & fraud).alias(f"tp{i}"),
            F.count_if(fired & ~fraud).alias(f"fp{i}"),
            F.count_if(~fired & fraud).alias(f"fn{i}"),
            F.count_if(~fired & ~fraud).alias(f"tn{i}"),
        ]
    totals = labelled.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"tp{i}").alias("true_positive"),
                F.col(f"fp{i}").alias("false_positive"),
                F.col(f"fn{i}").alias("false_negative"),
                F.col(f"tn{i}").alias("true_negative"),
            )
            for i, name in enumerate(names)
        ]
    )
    tp, fp, fn = F.col("true_positive"), F.col("false_positive"), F.col("false_negative")
    return totals.select(F.inline(rows)).select(
        "*",
        _ratio(tp, tp + fp).alias("rule_precision"),
        _ratio(tp, tp + fn).alias("rule_recall"),
    )


def _band_counts() -> list[Column]:
    band = F.col("fraud_risk_band")
    return [
        _count_if(band == "LOW").alias("low"),
        _count_if(band == "MEDIUM").alias("medium"),
        _count_if(band == "HIGH").alias("high"),
    ]


def rule_recall_by_fraud_type(features: DataFrame) -> DataFrame:
    """How the rule score and bands treat each labelled fraud type (null: unlabelled)."""
    return features.groupBy("fraud_type").agg(
        F.count("*").alias("transactions"),
        F.avg("fraud_risk_score").alias("mean_score"),
        *_band_counts(),
        _count_if(F.col("high_amount_flag") == 1).alias("high_amount_hits"),
        _count_if(F.col("foreign_transaction_flag") == 1).alias("foreign_hits"),
    )


def daily_band_counts(features: DataFrame) -> DataFrame:
    """Rows, fraud labels and money per payment day (UTC) and band."""
    return features.groupBy(
        utc_date("transaction_ts").alias("event_date"), "fraud_risk_band"
    ).agg(
        F.count("*").alias("transactions"),
        _fraud().alias("fraud_labelled"),
        F.sum("amount").alias("total_amount"),
    )


def fraud_rate_by_category(features: DataFrame) -> DataFrame:
    """Volume, money, fraud labels and high-band share per copied merchant category."""
    return features.groupBy("merchant_category").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        _fraud().alias("fraud_labelled"),
        (_fraud() / F.count("*")).alias("fraud_rate"),
        _count_if(F.col("fraud_risk_band") == "HIGH").alias("high_band"),
        F.avg("fraud_risk_score").alias("mean_score"),
    )


def lookup_bounded(keys: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left-joins dimension columns onto a small, bounded set of rows.

    The rows (bounded by the caller, e.g. a top-k) are checkpointed to the
    shared folder first, since they are used twice and would otherwise be
    computed twice. The dimension is then cut to the wanted keys by a
    semi-join that broadcasts those keys, so it is scanned once and never
    shuffled.
    """
    keys = keys.checkpoint()
    wanted = F.broadcast(keys.select(key).filter(F.col(key).isNotNull()).distinct())
    found = dim.select(key, *cols).join(wanted, key, "left_semi")
    return keys.join(found, key, "left")


def merchant_risk_ranking(features: DataFrame, merchants: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` merchants by fraud-labelled volume, then volume, then ID."""
    per_merchant = (
        features.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("transactions"),
            _fraud().alias("fraud_labelled"),
            F.coalesce(
                F.sum(F.when(F.col("is_fraud"), F.col("amount"))), F.lit(0.0)
            ).alias("fraud_amount"),
            F.avg("fraud_risk_score").alias("mean_score"),
        )
    )
    order = [F.desc("fraud_labelled"), F.desc("transactions"), F.asc("merchant_id")]
    top = per_merchant.orderBy(*order).limit(k)
    ranked = top.withColumn("merchant_rank", F.row_number().over(Window.orderBy(*order)))
    named = lookup_bounded(ranked, merchants, "merchant_id", ["merchant_name"])
    return named.select(
        "merchant_rank",
        "merchant_id",
        "merchant_name",
        "transactions",
        "fraud_labelled",
        "fraud_amount",
        "mean_score",
    )


def customer_risk_profile(features: DataFrame) -> DataFrame:
    """One profile per customer: counts, money, worst score, flags, labels, first and last time."""
    return features.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.max("fraud_risk_score").alias("max_score"),
        _count_if(F.col("fraud_risk_band") == "HIGH").alias("high_band"),
        F.sum("foreign_transaction_flag").cast("long").alias("foreign_flags"),
        F.sum("night_transaction_flag").cast("long").alias("night_flags"),
        _fraud().alias("fraud_labelled"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )


def top_risky_customers(features: DataFrame, customers: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` customers with the highest summed score, then most HIGH rows, then ID."""
    per_customer = features.groupBy("customer_id").agg(
        F.sum("fraud_risk_score").cast("long").alias("score_sum"),
        F.count("*").alias("transactions"),
        _count_if(F.col("fraud_risk_band") == "HIGH").alias("high_band"),
    )
    order = [F.desc("score_sum"), F.desc("high_band"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(k)
    ranked = top.withColumn("customer_rank", F.row_number().over(Window.orderBy(*order)))
    named = lookup_bounded(ranked, customers, "customer_id", ["kyc_status", "risk_tier"])
    return named.select(
        "customer_rank",
        "customer_id",
        "score_sum",
        "transactions",
        "high_band",
        "kyc_status",
        "risk_tier",
    )


def hourly_volume(features: DataFrame) -> DataFrame:
    """Rows, fraud labels, online rows and money per UTC hour, with the night window marked."""
    hours = features.groupBy("transaction_hour").agg(
        F.count("*").alias("transactions"),
        _fraud().alias("fraud_labelled"),
        F.sum("online_transaction_flag").cast("long").alias("online"),
        F.sum("amount").alias("total_amount"),
    )
    night = F.col("transaction_hour").between(NIGHT_START_HOUR, NIGHT_END_HOUR)
    return hours.withColumn("night_hour", F.when(night, 1).otherwise(0))


def device_channel_mix(features: DataFrame) -> DataFrame:
    """Volume, fraud labels and mean score per exact device type and online channel."""
    return features.groupBy("device_type", "is_online").agg(
        F.count("*").alias("transactions"),
        _fraud().alias("fraud_labelled"),
        F.avg("fraud_risk_score").alias("mean_score"),
    )


def customer_daily_spend(features: DataFrame) -> DataFrame:
    """Per customer and payment day: count, money, largest payment, distinct merchants."""
    return features.groupBy("customer_id", utc_date("transaction_ts").alias("event_date")).agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("merchant_id").alias("merchants"),
        _fraud().alias("fraud_labelled"),
    )


def foreign_country_pairs(features: DataFrame) -> DataFrame:
    """Foreign payments per (home, payment) country pair, with GEO_ANOMALY labels."""
    return (
        features.filter(F.col("foreign_transaction_flag") == 1)
        .groupBy("registered_country", "country_code")
        .agg(
            F.count("*").alias("transactions"),
            _count_if(F.col("is_fraud") & (F.col("fraud_type") == "GEO_ANOMALY")).alias(
                "geo_labelled"
            ),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("currency").alias("currencies"),
        )
    )


def kyc_tier_fraud(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Fraud labels and volume per KYC status and master risk tier (trimmed, upper-cased).

    Payments are first reduced to one row per customer, so the join to the
    customer table is between two tables of customer size, whatever the skew.
    """
    per_customer = features.groupBy("customer_id").agg(
        F.count("*").alias("n"),
        _fraud().alias("f"),
        _count_if(F.col("fraud_risk_band") == "HIGH").alias("h"),
    )
    master = customers.select(
        "customer_id", "kyc_status", F.upper(F.trim("risk_tier")).alias("risk_tier")
    )
    return (
        per_customer.join(master, "customer_id", "inner")
        .groupBy("kyc_status", "risk_tier")
        .agg(
            F.count("*").alias("customers"),
            F.sum("n").alias("transactions"),
            F.sum("f").alias("fraud_labelled"),
            (F.sum("f") / F.sum("n")).alias("fraud_rate"),
            F.sum("h").alias("high_band"),
        )
    )


# Amount cuts of the high-amount back-test.
SWEEP_THRESHOLDS = (250, 500, 750, 1000, 1500, 2000, 3000, 5000)


def high_amount_threshold_sweep(
    features: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Back-tests ``amount > t`` for each threshold against the labels, in one pass."""
    amount, fraud = F.col("amount"), F.coalesce(F.col("is_fraud"), F.lit(False))
    high_value = fraud & (F.col("fraud_type") == "HIGH_VALUE")
    aggs = [_count_if(high_value).alias("hv_total")]
    for i, t in enumerate(thresholds):
        above = amount > F.lit(float(t))
        aggs += [
            _count_if(above).alias(f"flagged{i}"),
            _count_if(above & fraud).alias(f"caught{i}"),
            _count_if(above & high_value).alias(f"hv{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"flagged{i}").alias("flagged"),
                F.col(f"caught{i}").alias("fraud_caught"),
                F.col("hv_total").alias("high_value_total"),
                F.col(f"hv{i}").alias("high_value_caught"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return features.agg(*aggs).select(F.inline(rows)).select(
        "*",
        _ratio(F.col("fraud_caught"), F.col("flagged")).alias("flag_precision"),
        _ratio(F.col("high_value_caught"), F.col("high_value_total")).alias("high_value_recall"),
    )


def score_with_master_data(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Rescores with the customer's master country and tier instead of the copied ones."""
    master = customers.select(
        "customer_id",
        F.col("registered_country").alias("master_registered_country"),
        F.col("risk_tier").alias("master_risk_tier"),
    )
    joined = features.join(master, "customer_id", "left")
    foreign = F.when(F.col("country_code") != F.col("master_registered_country"), 1).otherwise(0)
    high_risk = F.when(F.upper(F.col("master_risk_tier")) == "HIGH", 1).otherwise(0)
    rescored = joined.select(
        "transaction_id",
        "fraud_risk_score",
        "fraud_risk_band",
        foreign.alias("master_foreign_flag"),
        high_risk.alias("master_high_risk_flag"),
        (
            F.col("night_transaction_flag")
            + foreign
            + F.col("high_amount_flag")
            + high_risk
            + F.col("online_transaction_flag")
        )
        .cast("int")
        .alias("master_score"),
    )
    return rescored.select(
        "transaction_id",
        "fraud_risk_score",
        "master_score",
        "fraud_risk_band",
        band_of("master_score").alias("master_band"),
        "master_foreign_flag",
        "master_high_risk_flag",
        (F.col("fraud_risk_band") != band_of("master_score")).alias("band_changed"),
    )


def _valid_amount() -> Column:
    return F.col("amount").isNotNull() & ~F.isnan("amount")


def customer_amount_thresholds(
    features: DataFrame, k: float = 3.0, min_history: int = 5
) -> DataFrame:
    """Per-customer threshold: mean plus ``k`` sample standard deviations of amounts."""
    return (
        features.filter(_valid_amount())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("history"),
            F.avg("amount").alias("mean_amount"),
            F.stddev_samp("amount").alias("stddev_amount"),
        )
        .filter(F.col("history") >= min_history)
        .withColumn("threshold", F.col("mean_amount") + F.lit(float(k)) * F.col("stddev_amount"))
    )


def customer_threshold_flags(
    features: DataFrame, k: float = 3.0, min_history: int = 5
) -> DataFrame:
    """Scored payments above their customer's own threshold, beside the fixed-rule flag.

    The five needed columns of the payments are checkpointed to the shared
    folder, because both the thresholds and the comparison read them. A
    customer with a very large history is one hot join key; AQE's skew join
    splits that partition of the payments and repeats the single threshold
    row for each split.
    """
    valid = (
        features.filter(_valid_amount())
        .select("transaction_id", "customer_id", "amount", "high_amount_flag", "is_fraud")
        .checkpoint()
    )
    thresholds = customer_amount_thresholds(valid, k, min_history).select(
        "customer_id", "threshold"
    )
    return (
        valid.join(thresholds, "customer_id", "inner")
        .filter(F.col("amount") > F.col("threshold"))
        .select(
            "transaction_id", "customer_id", "amount", "threshold", "high_amount_flag", "is_fraud"
        )
    )


def amount_profile_by_currency(raw: DataFrame) -> DataFrame:
    """Nulls, NaN, refunds, zeros, large values and range of landed amounts per currency.

    Comparisons follow Spark's ordering, where NaN sorts above every number;
    the range ignores null and NaN.
    """
    amount = F.col("amount")
    usable = F.when(~F.isnan(amount), amount)
    return raw.groupBy("currency").agg(
        F.count("*").alias("landed_rows"),
        _count_if(amount.isNull()).alias("null_amount"),
        _count_if(F.isnan(amount)).alias("nan_amount"),
        _count_if(amount < 0).alias("negative"),
        _count_if(amount == 0).alias("zero"),
        _count_if(amount >= 1000).alias("at_least_1000"),
        F.min(usable).alias("min_amount"),
        F.max(usable).alias("max_amount"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per arrival date: rows, unparseable times, late and early rows, greatest lateness."""
    arrived = arrival_date()
    event = utc_date(parse_iso_utc("transaction_ts"))
    return (
        raw.select(arrived.alias("arrival_date"), event.alias("event_date"))
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("landed_rows"),
            _count_if(F.col("event_date").isNull()).alias("unparseable"),
            _count_if(F.col("event_date") < F.col("arrival_date")).alias("late_rows"),
            F.max(
                F.when(
                    F.col("event_date") < F.col("arrival_date"),
                    F.datediff("arrival_date", "event_date"),
                )
            ).alias("max_days_late"),
            _count_if(F.col("event_date") > F.col("arrival_date")).alias("early_rows"),
        )
    )


def raw_retention_window(raw: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows whose arrival date is later than ``as_of`` minus ``days``.

    The condition reads only the partition columns, so on a raw zone laid
    out as ``year=/month=/day=`` folders Spark prunes the expired folders
    instead of reading them.
    """
    cutoff = F.date_sub(F.to_date(F.lit(str(as_of))), days)
    return raw.filter(arrival_date() > cutoff)


def partition_inventory(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Rows per arrival-date partition in the raw, processed and feature zones.

    The feature zone holds exactly the processed rows with a parsed time,
    so its count comes from the same pass over the processed rows.
    """
    keys = list(PARTITION_COLUMNS)
    raw_counts = raw.groupBy(*keys).agg(
        F.count("*").alias("raw_rows"),
        F.lit(0).cast("long").alias("processed_rows"),
        F.lit(0).cast("long").alias("feature_rows"),
    )
    zone_counts = processed.groupBy(*keys).agg(
        F.lit(0).cast("long").alias("raw_rows"),
        F.count("*").alias("processed_rows"),
        _count_if(F.col("transaction_ts").isNotNull()).alias("feature_rows"),
    )
    return (
        raw_counts.unionByName(zone_counts)
        .groupBy(*keys)
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("processed_rows").alias("processed_rows"),
            F.sum("feature_rows").alias("feature_rows"),
        )
        .filter(F.col("raw_rows") > 0)
    )
