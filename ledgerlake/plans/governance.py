"""Governance jobs: quality reports, tenant scoping, write checks and user purges."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import quality as Q
from ledgerlake.operators import tenancy as Tn
from ledgerlake.plans import DEFAULT_PURGE_BEFORE
from ledgerlake.schemas import EXPORT_FORMATS, EXPORT_STATUSES, TX_TYPES
from ledgerlake.sources.tables import Tables


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """References to users or tokens that do not exist."""
    t = Tables(spark, root)
    users, tokens = t.users.select("id"), t.tokens.select("symbol")
    checks = [
        Q.orphans(t.transactions, "transactions", "user_id", users),
        Q.orphans(t.upload_files, "upload_files", "user_id", users),
        Q.orphans(t.export_requests, "export_requests", "user_id", users),
        Q.orphans(t.portfolio_values, "portfolio_values", "user_id", users),
        Q.orphans(t.transactions, "transactions", "token_symbol", tokens),
        Q.orphans(t.token_prices, "token_prices", "token_symbol", tokens),
    ]
    return reduce(DataFrame.unionByName, checks)


def find_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary and unique key values that occur more than once."""
    t = Tables(spark, root)
    c = F.col
    once_per_id = t.transactions.select("id", "user_id", "external_tx_id").distinct()
    checks = [
        Q.duplicate_keys(t.transactions, "transactions", "id", [c("id")]),
        Q.duplicate_keys(once_per_id, "transactions", "user_id,external_tx_id", [c("user_id"), c("external_tx_id")]),
        Q.duplicate_keys(t.token_prices, "token_prices", "token_symbol,fetched_at",
                         [c("token_symbol"), Q.ts_text("fetched_at")]),
        Q.duplicate_keys(t.portfolio_values, "portfolio_values", "user_id,calculated_at",
                         [c("user_id"), Q.ts_text("calculated_at")]),
        Q.duplicate_keys(t.users, "users", "id", [c("id")]),
        Q.duplicate_keys(t.tokens, "tokens", "symbol", [c("symbol")]),
        Q.duplicate_keys(t.tokens, "tokens", "coingecko_id", [c("coingecko_id")]),
        Q.duplicate_keys(t.upload_files, "upload_files", "upload_id", [c("upload_id")]),
        Q.duplicate_keys(t.export_requests, "export_requests", "id", [c("id")]),
    ]
    return reduce(DataFrame.unionByName, checks)


def table_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every landed table that break its not-null or allowed-value rules, counted per key and rule."""
    t = Tables(spark, root)
    c = F.col
    checks = [
        Q.rule_violations(t.users, "users", [c("id")], Q.not_null("id", "created_at")),
        Q.rule_violations(t.tokens, "tokens", [c("symbol")],
                          Q.not_null("id", "symbol", "decimals", "is_active")),
        Q.rule_violations(t.upload_files, "upload_files", [c("upload_id")],
                          Q.not_null("upload_id", "user_id", "filename", "body")),
        Q.rule_violations(t.transactions, "transactions", [c("id")],
                          [*Q.not_null("id", "user_id", "token_symbol", "occurred_at"), Q.one_of("tx_type", TX_TYPES),
                           ("amount not positive", c("amount").isNull() | (c("amount") <= 0))]),
        Q.rule_violations(t.ledger_changes, "ledger_changes", [c("seq")],
                          [*Q.not_null("seq", "changed_at"), Q.one_of("op", ("INSERT", "UPDATE", "DELETE"))]),
        Q.rule_violations(t.token_prices, "token_prices", [c("token_symbol"), Q.ts_text("fetched_at")],
                          Q.not_null("token_symbol", "price_usd", "source", "fetched_at")),
        Q.rule_violations(t.portfolio_values, "portfolio_values", [c("user_id"), Q.ts_text("calculated_at")],
                          Q.not_null("user_id", "total_value_usd", "calculated_at")),
        Q.rule_violations(t.export_requests, "export_requests", [c("id")],
                          [*Q.not_null("id", "user_id"), Q.one_of("format", EXPORT_FORMATS),
                           Q.one_of("status", EXPORT_STATUSES)]),
    ]
    return reduce(DataFrame.unionByName, checks)


def check_write_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger change, once per seq, with whether its actor may make it."""
    changes = Tables(spark, root).ledger_changes
    return changes.select("seq", "op", "actor_id", Q.write_allowed().alias("allowed")).distinct()


def purge_list(spark: SparkSession, root: str, before: datetime = DEFAULT_PURGE_BEFORE) -> DataFrame:
    """Ids of accounts created before ``before``."""
    return Tables(spark, root).users.filter(F.col("created_at") < F.lit(before)).select("id")


def purge_users(spark: SparkSession, root: str, before: datetime = DEFAULT_PURGE_BEFORE) -> DataFrame:
    """Rows each owned table would lose and keep when the purge list is removed."""
    t = Tables(spark, root)
    purged = purge_list(spark, root, before)
    counts = [
        Tn.purge_counts(t.users, purged, "users", owner="id"),
        Tn.purge_counts(t.transactions, purged, "transactions"),
        Tn.purge_counts(t.upload_files, purged, "upload_files"),
        Tn.purge_counts(t.portfolio_values, purged, "portfolio_values"),
        Tn.purge_counts(t.export_requests, purged, "export_requests"),
    ]
    return reduce(DataFrame.unionByName, counts)
