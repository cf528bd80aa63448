"""Quality checks and master-data lookups over a table folder.

Each function takes ``(spark, root)``; the ``*_SQL`` constants state the
same rows in DuckDB SQL over the tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.operators import attributes, lookups, quality
from fraudlake.plans.zones import feature_rows, processed_rows, raw_rows, with_features, with_processed
from fraudlake.sources.tables import read_table


def _masters(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "customer_master"),
        read_table(spark, root, "account_master"),
        read_table(spark, root, "merchant_master"),
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The validator over the raw zone: counts, violations and PASS or FAIL."""
    return quality.quality_report(raw_rows(spark, root), *_masters(spark, root))


def quality_report_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The validator for each arrival-date partition on its own."""
    return quality.quality_report_by_day(raw_rows(spark, root), *_masters(spark, root))


def _quality_sql(by: str) -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    join = f"USING ({by})" if by else "ON TRUE"
    return f"""WITH ids AS (
  SELECT {sel}count(*) AS total_rows, count(DISTINCT transaction_id)
         + CAST(count(*) FILTER (WHERE transaction_id IS NULL) > 0 AS INTEGER) AS distinct_ids
  FROM raw_transactions {group}
), checks AS (
  SELECT {sel}
    count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_master))
      AS orphan_customer_ids,
    count(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM account_master))
      AS orphan_account_ids,
    count(*) FILTER (WHERE merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM merchant_master))
      AS orphan_merchant_ids,
    count(*) FILTER (WHERE is_fraud AND fraud_type = 'GEO_ANOMALY'
             AND country_code IS NOT DISTINCT FROM registered_country) AS invalid_geo_labels,
    count(*) FILTER (WHERE is_fraud AND fraud_type = 'HIGH_VALUE' AND amount < 1000 AND NOT isnan(amount))
      AS invalid_high_value_labels
  FROM raw_transactions {group}
), joined AS (
  SELECT {sel}i.total_rows, i.distinct_ids, i.total_rows - i.distinct_ids AS duplicate_ids,
         c.orphan_customer_ids, c.orphan_account_ids, c.orphan_merchant_ids,
         c.invalid_geo_labels, c.invalid_high_value_labels
  FROM ids i JOIN checks c {join}
)
SELECT *, CASE WHEN duplicate_ids + orphan_customer_ids + orphan_account_ids
                    + orphan_merchant_ids + invalid_geo_labels + invalid_high_value_labels = 0
               THEN 'PASS' ELSE 'FAIL' END AS status
FROM joined"""


QUALITY_REPORT_SQL = _quality_sql("")
QUALITY_REPORT_BY_DAY_SQL = _quality_sql("year, month, day")


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction IDs landed more than once, with their surplus copies."""
    return quality.duplicate_transactions(raw_rows(spark, root))


DUPLICATE_TRANSACTIONS_SQL = """SELECT transaction_id, count(*) AS copies, count(*) - 1 AS surplus,
       count(DISTINCT (year, month, day)) AS arrival_dates
FROM raw_transactions GROUP BY transaction_id HAVING count(*) > 1"""


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated IDs whose copies disagree, and the columns that disagree."""
    return quality.duplicate_conflicts(raw_rows(spark, root))


def _conflict_sql() -> str:
    from fraudlake.schemas import CONTENT_FIELDS

    tests = ",\n    ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) "
        f"THEN '{c}' END"
        for c in CONTENT_FIELDS
    )
    return f"""WITH per_id AS (
  SELECT transaction_id, count(*) AS copies,
    list_filter([
    {tests}
    ], lambda x: x IS NOT NULL) AS differing_columns,
    count(DISTINCT (year, month, day)) AS landed_days
  FROM raw_transactions WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id HAVING count(*) > 1
)
SELECT * FROM per_id WHERE len(differing_columns) > 0"""


DUPLICATE_CONFLICTS_SQL = _conflict_sql()


def fraud_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Fraud-labelled rows per fraud type."""
    return quality.fraud_distribution(raw_rows(spark, root))


FRAUD_DISTRIBUTION_SQL = """SELECT fraud_type, count(*) AS fraud_rows
FROM raw_transactions WHERE is_fraud GROUP BY fraud_type"""


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Total, fraud and normal rows of the landed, labelled data."""
    return quality.label_balance(raw_rows(spark, root))


LABEL_BALANCE_SQL = """SELECT count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud,
       count(*) - count(*) FILTER (WHERE is_fraud) AS normal,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_fraud) / count(*) END AS fraud_share
FROM raw_transactions"""


def invalid_geo_labels(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rows labelled GEO_ANOMALY whose two countries are equal."""
    return quality.invalid_geo_labels(raw_rows(spark, root))


INVALID_GEO_LABELS_SQL = """SELECT transaction_id, country_code, registered_country
FROM raw_transactions
WHERE is_fraud AND fraud_type = 'GEO_ANOMALY'
  AND country_code IS NOT DISTINCT FROM registered_country"""


def invalid_high_value_labels(spark: SparkSession, root: str, threshold: float = 1000) -> DataFrame:
    """Fraud rows labelled HIGH_VALUE below the threshold."""
    return quality.invalid_high_value_labels(raw_rows(spark, root), threshold)


INVALID_HIGH_VALUE_LABELS_SQL = """SELECT transaction_id, amount FROM raw_transactions
WHERE is_fraud AND fraud_type = 'HIGH_VALUE' AND amount < 1000 AND NOT isnan(amount)"""


def inconsistent_fraud_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose fraud type and fraud flag contradict each other."""
    return quality.inconsistent_fraud_labels(raw_rows(spark, root))


INCONSISTENT_FRAUD_LABELS_SQL = """SELECT * FROM (
  SELECT transaction_id, fraud_type, is_fraud,
    CASE WHEN is_fraud IS NULL THEN 'flag_null'
         WHEN NOT is_fraud AND fraud_type IS NOT NULL THEN 'type_without_flag'
         WHEN is_fraud AND (fraud_type IS NULL
              OR fraud_type NOT IN ('HIGH_VALUE', 'GEO_ANOMALY', 'VELOCITY'))
           THEN 'flag_without_type' END AS problem
  FROM raw_transactions) WHERE problem IS NOT NULL"""


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row whose customer, account or merchant is unknown."""
    return quality.orphan_references(raw_rows(spark, root), *_masters(spark, root))


ORPHAN_REFERENCES_SQL = """SELECT 'customer' AS reference, transaction_id, customer_id AS ref_value
FROM raw_transactions
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_master)
UNION ALL
SELECT 'account', transaction_id, account_id FROM raw_transactions
WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM account_master)
UNION ALL
SELECT 'merchant', transaction_id, merchant_id FROM raw_transactions
WHERE merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM merchant_master)"""


def customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every account of every known customer."""
    customers, accounts, _ = _masters(spark, root)
    return lookups.customer_accounts(customers, accounts)


CUSTOMER_ACCOUNTS_SQL = """SELECT a.customer_id, a.account_id, a.account_type, a.account_status,
       a.balance, a.currency, c.registered_country, c.risk_tier
FROM account_master a JOIN customer_master c ON a.customer_id = c.customer_id"""


def customers_without_accounts(
    spark: SparkSession, root: str, active_only: bool = False
) -> DataFrame:
    """Customers that hold no account."""
    customers, accounts, _ = _masters(spark, root)
    return lookups.customers_without_accounts(customers, accounts, active_only)


CUSTOMERS_WITHOUT_ACCOUNTS_SQL = """SELECT customer_id, full_name, registered_country, risk_tier,
       kyc_status
FROM customer_master c
WHERE NOT EXISTS (SELECT 1 FROM account_master a WHERE a.customer_id = c.customer_id)"""


def accounts_without_customer(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose owner is not on the customer table."""
    customers, accounts, _ = _masters(spark, root)
    return lookups.accounts_without_customer(customers, accounts)


ACCOUNTS_WITHOUT_CUSTOMER_SQL = """SELECT account_id, customer_id, account_status, currency
FROM account_master a
WHERE NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = a.customer_id)"""


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments with their customer, account and merchant attributes."""
    return lookups.enrich_transactions(processed_rows(spark, root, "customer_id", "account_id", "merchant_id", "country_code"), *_masters(spark, root))


ENRICH_TRANSACTIONS_SQL = with_processed(
    """SELECT p.transaction_id, p.customer_id, p.account_id, p.merchant_id,
       c.registered_country AS master_registered_country, c.risk_tier AS master_risk_tier,
       m.merchant_category AS master_merchant_category, a.currency AS account_currency,
       coalesce(p.country_code, c.registered_country) AS country_code_filled
FROM processed p
LEFT JOIN customer_master c ON p.customer_id = c.customer_id
LEFT JOIN account_master a ON p.account_id = a.account_id
LEFT JOIN merchant_master m ON p.merchant_id = m.merchant_id"""
)


def resolve_currency(spark: SparkSession, root: str) -> DataFrame:
    """The currency each clean payment should carry, and whether it does."""
    return lookups.resolve_currency(
        processed_rows(spark, root, "country_code", "account_id", "currency"), read_table(spark, root, "account_master")
    )


RESOLVE_CURRENCY_SQL = with_processed(
    """, resolved AS (
  SELECT p.transaction_id, p.country_code, p.currency,
    CASE p.country_code WHEN 'US' THEN 'USD' WHEN 'GB' THEN 'GBP' WHEN 'CA' THEN 'CAD'
      WHEN 'DE' THEN 'EUR' WHEN 'FR' THEN 'EUR' WHEN 'SG' THEN 'SGD' WHEN 'AE' THEN 'AED'
      ELSE a.currency END AS expected_currency
  FROM processed p LEFT JOIN account_master a ON p.account_id = a.account_id
)
SELECT *, currency = expected_currency AS matches FROM resolved"""
)


def account_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments on a known account of another customer."""
    return lookups.account_owner_mismatch(
        processed_rows(spark, root, "customer_id", "account_id"), read_table(spark, root, "account_master")
    )


ACCOUNT_OWNER_MISMATCH_SQL = with_processed(
    """SELECT p.transaction_id, p.customer_id, p.account_id, a.customer_id AS account_owner
FROM processed p JOIN account_master a ON p.account_id = a.account_id
WHERE p.customer_id IS DISTINCT FROM a.customer_id"""
)


def suspended_account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments per suspended account."""
    return lookups.suspended_account_activity(
        processed_rows(spark, root, "account_id", "is_fraud"), read_table(spark, root, "account_master")
    )


SUSPENDED_ACCOUNT_ACTIVITY_SQL = with_processed(
    """SELECT a.account_id, a.customer_id, count(*) AS transactions, sum(p.amount) AS total_amount,
       count(*) FILTER (WHERE p.is_fraud) AS fraud_labelled, min(p.transaction_ts) AS first_ts,
       max(p.transaction_ts) AS last_ts
FROM processed p JOIN account_master a ON p.account_id = a.account_id
WHERE a.account_status = 'SUSPENDED'
GROUP BY a.account_id, a.customer_id"""
)


def merchant_category_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments whose copied category disagrees with the merchant's."""
    return lookups.merchant_category_mismatch(
        processed_rows(spark, root, "merchant_id", "merchant_category"), read_table(spark, root, "merchant_master")
    )


MERCHANT_CATEGORY_MISMATCH_SQL = with_processed(
    """SELECT p.transaction_id, p.merchant_id, p.merchant_category,
       m.merchant_category AS master_category
FROM processed p JOIN merchant_master m ON p.merchant_id = m.merchant_id
WHERE p.merchant_category IS DISTINCT FROM m.merchant_category"""
)


def customer_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments whose copied country or tier differs from the customer's record."""
    return lookups.customer_attribute_drift(
        processed_rows(spark, root, "customer_id", "registered_country", "customer_risk_tier"), read_table(spark, root, "customer_master")
    )


CUSTOMER_ATTRIBUTE_DRIFT_SQL = with_processed(
    """SELECT * FROM (
  SELECT p.transaction_id, p.customer_id,
         p.registered_country IS DISTINCT FROM c.registered_country AS country_differs,
         p.customer_risk_tier IS DISTINCT FROM c.risk_tier AS tier_differs,
         p.registered_country, c.registered_country AS master_registered_country,
         p.customer_risk_tier, c.risk_tier AS master_risk_tier
  FROM processed p JOIN customer_master c ON p.customer_id = c.customer_id)
WHERE country_differs OR tier_differs"""
)


def customer_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """When each customer's registered country and risk tier changed, as scored payments carry them."""
    return attributes.attribute_history(feature_rows(spark, root, "customer_id"))


CUSTOMER_ATTRIBUTE_HISTORY_SQL = with_features(
    """, times AS (
  SELECT customer_id, transaction_ts, count(*) AS payments,
         arg_max(registered_country, transaction_id) FILTER (registered_country IS NOT NULL) AS country,
         arg_max(customer_risk_tier, transaction_id) FILTER (customer_risk_tier IS NOT NULL) AS tier
  FROM features WHERE customer_id <> '' GROUP BY customer_id, transaction_ts
), valid AS (
  SELECT customer_id, transaction_ts, payments, last_value(country IGNORE NULLS) OVER past AS country,
         last_value(tier IGNORE NULLS) OVER past AS tier
  FROM times WINDOW past AS (PARTITION BY customer_id ORDER BY transaction_ts ROWS UNBOUNDED PRECEDING)
), marked AS (
  SELECT *, row_number() OVER past = 1 OR lag(country) OVER past IS DISTINCT FROM country
            OR lag(tier) OVER past IS DISTINCT FROM tier AS changed
  FROM valid WINDOW past AS (PARTITION BY customer_id ORDER BY transaction_ts)
), numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY customer_id ORDER BY transaction_ts) AS span FROM marked
), spans AS (
  SELECT customer_id, min(transaction_ts) AS valid_from, any_value(country) AS registered_country,
         any_value(tier) AS customer_risk_tier, CAST(sum(payments) AS BIGINT) AS payments
  FROM numbered GROUP BY customer_id, span
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       registered_country, customer_risk_tier, payments FROM spans"""
)


def currency_mismatch_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per payment country: clean payments whose currency matches the implied one or not."""
    resolved = lookups.resolve_currency(
        processed_rows(spark, root, "country_code", "account_id", "currency"), read_table(spark, root, "account_master")
    )
    return lookups.currency_mismatch_by_country(resolved)


CURRENCY_MISMATCH_BY_COUNTRY_SQL = with_processed(
    """, resolved AS (
  SELECT p.country_code, p.currency,
    CASE p.country_code WHEN 'US' THEN 'USD' WHEN 'GB' THEN 'GBP' WHEN 'CA' THEN 'CAD'
      WHEN 'DE' THEN 'EUR' WHEN 'FR' THEN 'EUR' WHEN 'SG' THEN 'SGD' WHEN 'AE' THEN 'AED'
      ELSE a.currency END AS expected_currency
  FROM processed p LEFT JOIN account_master a ON p.account_id = a.account_id
), compared AS (SELECT country_code, currency = expected_currency AS matches FROM resolved)
SELECT country_code, count(*) AS transactions,
       count(*) FILTER (WHERE matches) AS matching,
       count(*) FILTER (WHERE NOT matches) AS mismatching,
       count(*) FILTER (WHERE matches IS NULL) AS unknown
FROM compared GROUP BY country_code"""
)
