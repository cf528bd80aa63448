"""Lookups between payments and master data, all exact equi-joins.

Keys compare exactly: case and spaces count, and a null key matches
nothing. The master tables have unique keys, so a left join never adds
payment rows. Spark's AQE chooses broadcast joins for master tables whose
runtime size is under the broadcast threshold and sort-merge joins beyond
it, and splits a payment-side partition that a hot key makes skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.currency import currency_for_country


def customer_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account of every known customer, whatever its status."""
    master = customers.select("customer_id", "registered_country", "risk_tier")
    return accounts.join(master, "customer_id", "inner").select(
        "customer_id",
        "account_id",
        "account_type",
        "account_status",
        "balance",
        "currency",
        "registered_country",
        "risk_tier",
    )


def customers_without_accounts(
    customers: DataFrame, accounts: DataFrame, active_only: bool = False
) -> DataFrame:
    """Customers holding no account (with ``active_only``, no ACTIVE account)."""
    held = accounts
    if active_only:
        held = held.filter(F.col("account_status") == "ACTIVE")
    return customers.join(held.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", "full_name", "registered_country", "risk_tier", "kyc_status"
    )


def accounts_without_customer(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose owner is not on the customer table."""
    return accounts.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "account_id", "customer_id", "account_status", "currency"
    )


def enrich_transactions(
    tx: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Attaches master attributes to every payment; unknown references give nulls.

    The merchant's own country is not a payment country and is left out.
    """
    cust = customers.select(
        "customer_id",
        F.col("registered_country").alias("master_registered_country"),
        F.col("risk_tier").alias("master_risk_tier"),
    )
    acct = accounts.select("account_id", F.col("currency").alias("account_currency"))
    merch = merchants.select(
        "merchant_id", F.col("merchant_category").alias("master_merchant_category")
    )
    joined = (
        tx.select("transaction_id", "customer_id", "account_id", "merchant_id", "country_code")
        .join(cust, "customer_id", "left")
        .join(acct, "account_id", "left")
        .join(merch, "merchant_id", "left")
    )
    return joined.select(
        "transaction_id",
        "customer_id",
        "account_id",
        "merchant_id",
        "master_registered_country",
        "master_risk_tier",
        "master_merchant_category",
        "account_currency",
        F.coalesce("country_code", "master_registered_country").alias("country_code_filled"),
    )


def resolve_currency(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """The currency a payment's country implies, else its account's currency."""
    acct = accounts.select("account_id", F.col("currency").alias("account_currency"))
    joined = tx.select("transaction_id", "account_id", "country_code", "currency").join(
        acct, "account_id", "left"
    )
    expected = currency_for_country("country_code", "account_currency")
    return joined.select(
        "transaction_id",
        "country_code",
        "currency",
        expected.alias("expected_currency"),
        (F.col("currency") == expected).alias("matches"),
    )


def account_owner_mismatch(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payments on a known account that belongs to another customer (null counts as other)."""
    owners = accounts.select("account_id", F.col("customer_id").alias("account_owner"))
    return (
        tx.select("transaction_id", "customer_id", "account_id")
        .join(owners, "account_id", "inner")
        .filter(~F.col("customer_id").eqNullSafe(F.col("account_owner")))
        .select("transaction_id", "customer_id", "account_id", "account_owner")
    )


def suspended_account_activity(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payments per SUSPENDED account, with money, labels and first and last time.

    Payments are reduced to one row per account before the join, so the
    join is between two account-sized tables whatever the skew.
    """
    per_account = tx.groupBy("account_id").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("fraud_labelled"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )
    suspended = accounts.filter(F.col("account_status") == "SUSPENDED").select(
        "account_id", "customer_id"
    )
    return suspended.join(per_account, "account_id", "inner").select(
        "account_id",
        "customer_id",
        "transactions",
        "total_amount",
        "fraud_labelled",
        "first_ts",
        "last_ts",
    )


def merchant_category_mismatch(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payments whose copied category is null or differs from the merchant's."""
    master = merchants.select(
        "merchant_id", F.col("merchant_category").alias("master_category")
    )
    return (
        tx.select("transaction_id", "merchant_id", "merchant_category")
        .join(master, "merchant_id", "inner")
        .filter(~F.col("merchant_category").eqNullSafe(F.col("master_category")))
        .select("transaction_id", "merchant_id", "merchant_category", "master_category")
    )


def customer_attribute_drift(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments whose copied country or risk tier no longer equals the customer's record."""
    master = customers.select(
        "customer_id",
        F.col("registered_country").alias("master_registered_country"),
        F.col("risk_tier").alias("master_risk_tier"),
    )
    joined = tx.select(
        "transaction_id", "customer_id", "registered_country", "customer_risk_tier"
    ).join(master, "customer_id", "inner")
    country = ~F.col("registered_country").eqNullSafe(F.col("master_registered_country"))
    tier = ~F.col("customer_risk_tier").eqNullSafe(F.col("master_risk_tier"))
    return joined.filter(country | tier).select(
        "transaction_id",
        "customer_id",
        country.alias("country_differs"),
        tier.alias("tier_differs"),
        "registered_country",
        "master_registered_country",
        "customer_risk_tier",
        "master_risk_tier",
    )


def currency_mismatch_by_country(resolved: DataFrame) -> DataFrame:
    """Per exact payment country: clean payments whose currency matches the one
    implied, differs from it, or cannot be compared."""
    return resolved.groupBy("country_code").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.coalesce(F.col("matches"), F.lit(False))).alias("matching"),
        F.count_if(F.coalesce(~F.col("matches"), F.lit(False))).alias("mismatching"),
        F.count_if(F.col("matches").isNull()).alias("unknown"),
    )
