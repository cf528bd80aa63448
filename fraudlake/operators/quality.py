"""Data-quality checks of landed payments against master data.

Counts are occurrences, not distinct IDs: three copies of an ID are two
duplicates, and every row naming an unknown customer is one orphan. A null
key is an orphan; a null transaction ID counts once among the distinct IDs.

The checks never collect key sets to the driver. Orphans are found by
reducing payments to one row per (reference, key) first, map-side, and
anti-joining those keys with the master keys; a key held by a large share
of all payments is then a single row in the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fraudlake.schemas import CONTENT_FIELDS, PARTITION_COLUMNS
from fraudlake.streaming.records import TEXT_FIELDS, is_one_json_value, typed_field

HIGH_VALUE_THRESHOLD = 1000
FRAUD_TYPES = ("HIGH_VALUE", "GEO_ANOMALY", "VELOCITY")

# (reference name, payment column, master key column)
REFERENCES = (
    ("customer", "customer_id", "customer_id"),
    ("account", "account_id", "account_id"),
    ("merchant", "merchant_id", "merchant_id"),
)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def invalid_geo_condition() -> Column:
    """Fraud labelled GEO_ANOMALY although both countries are equal (two nulls equal)."""
    return (
        F.coalesce(F.col("is_fraud"), F.lit(False))
        & (F.col("fraud_type") == "GEO_ANOMALY")
        & F.col("country_code").eqNullSafe(F.col("registered_country"))
    )


def invalid_high_value_condition(threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Fraud labelled HIGH_VALUE with an amount below the threshold; null and NaN are not."""
    return (
        F.coalesce(F.col("is_fraud"), F.lit(False))
        & (F.col("fraud_type") == "HIGH_VALUE")
        & F.coalesce(F.col("amount") < F.lit(threshold), F.lit(False))
        & ~F.coalesce(F.isnan("amount"), F.lit(False))
    )


def invalid_geo_labels(tx: DataFrame) -> DataFrame:
    """Every row failing the GEO_ANOMALY label check."""
    return tx.filter(invalid_geo_condition()).select(
        "transaction_id", "country_code", "registered_country"
    )


def invalid_high_value_labels(tx: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Every row failing the HIGH_VALUE label check."""
    return tx.filter(invalid_high_value_condition(threshold)).select("transaction_id", "amount")


def inconsistent_fraud_labels(tx: DataFrame) -> DataFrame:
    """Rows whose fraud type and fraud flag contradict each other."""
    fraud, kind = F.col("is_fraud"), F.col("fraud_type")
    problem = (
        F.when(fraud.isNull(), F.lit("flag_null"))
        .when(~fraud & kind.isNotNull(), F.lit("type_without_flag"))
        .when(fraud & (kind.isNull() | ~kind.isin(*FRAUD_TYPES)), F.lit("flag_without_type"))
    )
    return (
        tx.select("transaction_id", "fraud_type", "is_fraud", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def fraud_distribution(tx: DataFrame) -> DataFrame:
    """Rows per exact fraud type among rows whose label is true."""
    return (
        tx.filter(F.col("is_fraud"))
        .groupBy("fraud_type")
        .agg(F.count("*").alias("fraud_rows"))
    )


def label_balance(tx: DataFrame) -> DataFrame:
    """Total, fraud and normal rows (a null label counts as normal) and the fraud share."""
    return tx.agg(
        F.count("*").alias("total"),
        _count_if(F.col("is_fraud")).alias("fraud"),
    ).select(
        "total",
        "fraud",
        (F.col("total") - F.col("fraud")).alias("normal"),
        F.when(F.col("total") != 0, F.col("fraud") / F.col("total")).alias("fraud_share"),
    )


def _distinct_dates() -> Column:
    """Distinct arrival dates of a group, as the size of a set of at most one entry per day.

    A set aggregate keeps the other aggregates of the same pass partial;
    a distinct count would make Spark expand every row once per distinct
    group.
    """
    return F.size(F.collect_set(F.concat_ws("-", *PARTITION_COLUMNS))).cast("long")


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """IDs held by more than one row (all null IDs form one group), with surplus copies."""
    return (
        tx.groupBy("transaction_id")
        .agg(F.count("*").alias("copies"), _distinct_dates().alias("arrival_dates"))
        .filter(F.col("copies") > 1)
        .select(
            "transaction_id",
            "copies",
            (F.col("copies") - 1).alias("surplus"),
            "arrival_dates",
        )
    )


def duplicate_conflicts(tx: DataFrame) -> DataFrame:
    """Repeated IDs whose copies disagree in content, and which columns disagree.

    A column differs within an ID when its minimum and maximum differ or
    when nulls and values are mixed. Both are partial aggregates: each task
    reduces the copies of an ID to one row before the shuffle, so an ID with
    very many copies never gathers in one task.
    """
    aggs = [F.count("*").alias("copies"), _distinct_dates().alias("landed_days")]
    for i, c in enumerate(CONTENT_FIELDS):
        aggs += [
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.count(c).alias(f"nn{i}"),
        ]
    keyed = tx.filter(F.col("transaction_id").isNotNull())
    per_id = keyed.groupBy("transaction_id").agg(*aggs).filter(F.col("copies") > 1)
    differs = []
    for i, c in enumerate(CONTENT_FIELDS):
        nn = F.col(f"nn{i}")
        mixed = (nn > 0) & (nn < F.col("copies"))
        unequal = F.coalesce(~F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")), F.lit(False))
        differs.append(F.when(mixed | unequal, F.lit(c)))
    names = F.filter(F.array(*differs), lambda x: x.isNotNull())
    return (
        per_id.select("transaction_id", "copies", names.alias("differing_columns"), "landed_days")
        .filter(F.size("differing_columns") > 0)
    )


def master_keys(customers: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """(reference, value) for every key of the three master tables."""
    frames = {"customer": customers, "account": accounts, "merchant": merchants}
    parts = [
        frames[ref].select(F.lit(ref).alias("reference"), F.col(key).alias("value"))
        for ref, _, key in REFERENCES
    ]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys.filter(F.col("value").isNotNull())


def _references(tx: DataFrame, extra: Sequence[str]) -> DataFrame:
    refs = F.array(
        *[
            F.struct(F.lit(ref).alias("reference"), F.col(col).alias("value"))
            for ref, col, _ in REFERENCES
        ]
    )
    return tx.select(*extra, F.inline(refs))


def orphan_references(
    tx: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """One row per (payment row, reference) whose key is null or on no master record.

    A payment row gives up to three rows; repeated payment rows repeat them.
    AQE splits a hot key's partition of the payment side if it is skewed.
    """
    refs = _references(tx, ["transaction_id"])
    keys = master_keys(customers, accounts, merchants)
    return refs.join(keys, ["reference", "value"], "left_anti").select(
        "reference", "transaction_id", F.col("value").alias("ref_value")
    )


QUALITY_COLUMNS = (
    "total_rows",
    "distinct_ids",
    "duplicate_ids",
    "orphan_customer_ids",
    "orphan_account_ids",
    "orphan_merchant_ids",
    "invalid_geo_labels",
    "invalid_high_value_labels",
    "status",
)
_VIOLATIONS = QUALITY_COLUMNS[2:8]


def quality_counts(
    tx: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """The validator's report per group of ``by`` (one row overall when ``by`` is empty).

    One pass over the payments: each row becomes four keyed rows, its
    transaction ID (carrying the two label checks) and its customer, account
    and merchant references. These are reduced map-side to one row per
    (group, kind, value) with counts, matched against the master keys, and
    summed per group. Nothing is joined back to the payments.
    """
    by = list(by)
    geo = F.coalesce(invalid_geo_condition(), F.lit(False)).cast("int")
    high = F.coalesce(invalid_high_value_condition(), F.lit(False)).cast("int")
    zero = F.lit(0)
    kinds = F.array(
        F.struct(
            F.lit("id").alias("reference"),
            F.col("transaction_id").alias("value"),
            geo.alias("geo"),
            high.alias("high"),
        ),
        *[
            F.struct(
                F.lit(ref).alias("reference"),
                F.col(col).alias("value"),
                zero.alias("geo"),
                zero.alias("high"),
            )
            for ref, col, _ in REFERENCES
        ],
    )
    keyed = tx.select(*by, F.inline(kinds)).groupBy(*by, "reference", "value").agg(
        F.count("*").alias("n"), F.sum("geo").alias("geo"), F.sum("high").alias("high")
    )
    known = master_keys(customers, accounts, merchants).distinct().withColumn("_known", F.lit(True))
    # A left join plus a null test, not an anti-join: Catalyst would push an
    # anti-join below the aggregation and match every payment row instead of
    # the distinct keys, which is the costly plan when master data is large.
    matched = keyed.join(known, ["reference", "value"], "left")
    is_id = F.col("reference") == "id"

    def orphan(ref: str) -> Column:
        hit = (F.col("reference") == ref) & F.col("_known").isNull()
        return F.sum(F.when(hit, F.col("n")).otherwise(0))

    sums = matched.groupBy(*by).agg(
        F.sum(F.when(is_id, F.col("n")).otherwise(0)).alias("total_rows"),
        F.count_if(is_id).alias("distinct_ids"),
        *[orphan(ref).alias(f"orphan_{ref}_ids") for ref, _, _ in REFERENCES],
        F.sum("geo").alias("invalid_geo_labels"),
        F.sum("high").alias("invalid_high_value_labels"),
    )
    summed = sums.select(
        *by,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in (
                "total_rows",
                "distinct_ids",
                "orphan_customer_ids",
                "orphan_account_ids",
                "orphan_merchant_ids",
                "invalid_geo_labels",
                "invalid_high_value_labels",
            )
        ],
    )
    with_dups = summed.withColumn("duplicate_ids", F.col("total_rows") - F.col("distinct_ids"))
    clean = F.lit(True)
    for c in _VIOLATIONS:
        clean = clean & (F.col(c) == 0)
    return with_dups.select(
        *by,
        *QUALITY_COLUMNS[:-1],
        F.when(clean, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def quality_report(
    tx: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """One report row; empty input gives zeros and PASS. FAIL is a value, never an error."""
    return quality_counts(tx, customers, accounts, merchants)


def quality_report_by_day(
    tx: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """The report for each arrival-date partition on its own."""
    return quality_counts(tx, customers, accounts, merchants, by=PARTITION_COLUMNS)


BATCH_COLUMNS = ("batch_id", "file_name", "parsed") + QUALITY_COLUMNS


def parse_batch_body(body) -> tuple[Column, Column]:
    """(is a JSON array of objects, its payment objects) of a batch file's text.

    An element that is no object makes Spark read none of them, so such a
    file does not count as parsed. Fields are read as text and cast one by one, as on the stream, so an
    odd value type spoils only that value, never the file.
    """
    body = F.col(body) if isinstance(body, str) else body
    element = StructType([f for f in TEXT_FIELDS.fields if not f.name.startswith("_")])
    parsed = F.from_json(body, ArrayType(element))
    objects = F.coalesce(F.forall(parsed, lambda t: t.isNotNull()), F.lit(False))
    ok = is_one_json_value(body, "[") & objects
    typed = F.transform(
        parsed,
        lambda t: F.struct(*[typed_field(t, f.name).alias(f.name) for f in element.fields]),
    )
    return ok, typed


def validate_json_batches(
    batches: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """The validator per labelled batch file, each body one JSON array of payments.

    A body that is not a JSON array of objects gives an ERROR row with zero counts and
    never fails the job; an empty array passes. The payments of all files
    are checked together by ``quality_counts`` grouped by file.
    """
    ok, rows = parse_batch_body("body")
    files = batches.select("batch_id", "file_name", ok.alias("parsed"), rows.alias("rows"))
    payments = files.filter("parsed").select("batch_id", F.explode("rows").alias("t")).select(
        "batch_id", "t.*"
    )
    counts = quality_counts(payments, customers, accounts, merchants, by=["batch_id"]).drop("status")
    joined = files.drop("rows").join(counts, "batch_id", "left")
    filled = joined.select(
        "batch_id",
        "file_name",
        "parsed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_COLUMNS[:-1]],
    )
    clean = F.lit(True)
    for c in _VIOLATIONS:
        clean = clean & (F.col(c) == 0)
    status = (
        F.when(~F.col("parsed"), F.lit("ERROR"))
        .when(clean, F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    return filled.withColumn("status", status).select(*BATCH_COLUMNS)
