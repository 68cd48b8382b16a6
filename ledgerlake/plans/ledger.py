"""Ledger jobs: clean extract, signed amounts, holdings and activity reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ledger as L
from ledgerlake.plans import DEFAULT_BALANCE_INSTANT
from ledgerlake.sources.tables import Tables


def holdings_from(spark: SparkSession, root: str) -> DataFrame:
    """Current holdings recomputed from the whole ledger of ``root``."""
    return L.compute_holdings(L.valid_ledger(Tables(spark, root).transactions))


def with_signed_amount(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction once per id with its signed amount."""
    return L.with_signed_amount(Tables(spark, root).transactions)


def clean_ledger_extract(spark: SparkSession, root: str) -> DataFrame:
    """The clean ledger: valid transactions once each, fee defaulted, signed amount added."""
    return L.clean_ledger(Tables(spark, root).transactions).select(
        "id", "user_id", "external_tx_id", "token_symbol", "tx_type", "amount", "fee", "occurred_at",
        "source_file_id", "created_at", "updated_at", "signed_amount")


def quarantine_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Invalid transactions once each, with every row rule they break in a fixed order."""
    return L.quarantine(Tables(spark, root).transactions).select(
        "id", "user_id", "external_tx_id", "token_symbol", "tx_type", "amount", "occurred_at", "reasons")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the ledger extract, one row per transaction and rule."""
    return L.violations(Tables(spark, root).transactions)


def compute_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Balance per user and token from the whole ledger."""
    return holdings_from(spark, root)


def negative_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Holdings below zero."""
    return holdings_from(spark, root).filter(F.col("total_amount") < 0)


def holdings_as_of(spark: SparkSession, root: str, at: datetime = DEFAULT_BALANCE_INSTANT) -> DataFrame:
    """Balances counting only transactions that occurred by ``at``."""
    return L.holdings_as_of(Tables(spark, root).transactions, at)


def daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Daily net change and closing balance per user and token."""
    ledger = L.valid_ledger(Tables(spark, root).transactions, ("occurred_at",))
    return L.daily_balances(ledger).select("user_id", "token_symbol", "day", "net_change", "balance")


def net_flows_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily flow totals per token and transaction type."""
    ledger = L.valid_ledger(Tables(spark, root).transactions, ("occurred_at",))
    return L.net_flows_daily(ledger).select("token_symbol", "day", "tx_type", "tx_count", "amount_total", "users")


def user_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: rows, distinct tokens, buys and sells."""
    ledger = L.valid_ledger(Tables(spark, root).transactions, ("occurred_at",))
    return L.user_activity_daily(ledger).select("user_id", "day", "tx_count", "tokens", "buys", "sells")


def top_holders_per_token(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest holders of every token, ties included."""
    return L.top_holders(holdings_from(spark, root), 10)


def scope_to_user(spark: SparkSession, root: str, user_id: str | None = None) -> DataFrame:
    """One user's own transactions; by default the busiest account's."""
    tx = Tables(spark, root).transactions
    if user_id is None:
        user_id = L.busiest_user(tx)
    return (tx.filter(F.col("user_id") == F.lit(user_id))
            .select("id", "token_symbol", "tx_type", "amount", "occurred_at")
            .distinct())
