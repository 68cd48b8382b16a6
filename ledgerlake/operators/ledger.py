"""Ledger operators: clean rows, signed amounts and balances.

Raw extracts may repeat a transaction identically; every operator here counts a
transaction once per ``id``. Because repeats are exact copies, a hash-based
``distinct`` over the needed columns removes them without sorting. Filters run
before the de-duplication so they reach the Parquet scan and shrink the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import is_valid_row, signed_amount
from ledgerlake.schemas import TX_TYPES

# Largest single amount whose negation and products stay exact (see functions.money).
AMOUNT_LIMIT = 10 ** 16


def valid_ledger(transactions: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows that count toward holdings, once per ``id``, with ``signed_amount``.

    ``columns`` names the extra columns a caller needs beyond the key columns,
    so the scan reads only those. Rows sharing an ``id`` are identical copies,
    so a hash-based ``distinct`` over the selected columns removes them without
    sorting the ledger.
    """
    keep = ["id", "user_id", "token_symbol", "tx_type", "amount", *[c for c in columns if c not in
                                                                       ("id", "user_id", "token_symbol", "tx_type", "amount")]]
    return (transactions.filter(is_valid_row())
            .select(*keep)
            .distinct()
            .withColumn("signed_amount", signed_amount()))


def with_signed_amount(transactions: DataFrame) -> DataFrame:
    """Every transaction once per ``id`` with its signed amount, dirty rows included."""
    return (transactions.select("id", "tx_type", "amount")
            .distinct()
            .withColumn("signed_amount", signed_amount()))


def broken_rules() -> Column:
    """The row rules a transaction breaks, in a fixed order; empty when it breaks none."""
    c = F.col
    return F.array_compact(F.array(
        F.when(c("user_id").isNull(), F.lit("user_id missing")),
        F.when(c("token_symbol").isNull(), F.lit("token_symbol missing")),
        F.when(c("tx_type").isNull() | ~c("tx_type").isin(*TX_TYPES), F.lit("tx_type invalid")),
        F.when(c("amount").isNull() | (c("amount") <= 0), F.lit("amount not positive")),
        F.when(c("amount") >= F.lit(AMOUNT_LIMIT), F.lit("amount too large")),
        F.when(c("occurred_at").isNull(), F.lit("occurred_at missing")),
    ))


def violations(transactions: DataFrame) -> DataFrame:
    """``(id, rule)`` for every row rule a transaction breaks, each pair once."""
    return (transactions.select("id", F.explode(broken_rules()).alias("rule"))
            .dropDuplicates(["id", "rule"]))


def clean_ledger(transactions: DataFrame) -> DataFrame:
    """Valid transactions once per ``id`` with stored columns, ``fee`` defaulted to 0 and ``signed_amount``."""
    return (transactions.filter(is_valid_row())
            .distinct()
            .withColumn("fee", F.coalesce("fee", F.lit(0).cast("decimal(38,18)")))
            .withColumn("signed_amount", signed_amount()))


def quarantine(transactions: DataFrame) -> DataFrame:
    """Invalid transactions once each, with the ordered list of rules they break."""
    return (transactions.filter(~F.coalesce(is_valid_row(), F.lit(False))).distinct()
            .withColumn("reasons", broken_rules()))


def compute_holdings(ledger: DataFrame) -> DataFrame:
    """Balance per ``(user_id, token_symbol)`` from valid ledger rows carrying ``signed_amount``.

    Partial aggregation before the shuffle collapses hot users and tokens.
    """
    return (ledger.groupBy("user_id", "token_symbol")
            .agg(F.sum("signed_amount").cast("decimal(38,18)").alias("total_amount")))


def holdings_as_of(transactions: DataFrame, at: datetime) -> DataFrame:
    """Balances counting only valid rows that occurred at or before ``at``."""
    rows = valid_ledger(transactions.filter(F.col("occurred_at") <= F.lit(at)))
    return compute_holdings(rows)


def daily_balances(ledger: DataFrame) -> DataFrame:
    """Net change and closing balance per user, token and active UTC day.

    The running sum is a window per holding over its daily rows, which number
    at most one per calendar day, so no partition grows with the ledger.
    """
    daily = (ledger.withColumn("day", F.to_date("occurred_at"))
             .groupBy("user_id", "token_symbol", "day")
             .agg(F.sum("signed_amount").cast("decimal(38,18)").alias("net_change")))
    w = (Window.partitionBy("user_id", "token_symbol").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("balance", F.sum("net_change").over(w).cast("decimal(38,18)"))


def net_flows_daily(ledger: DataFrame) -> DataFrame:
    """Row count, unsigned amount and distinct users per token, UTC day and type."""
    return (ledger.withColumn("day", F.to_date("occurred_at"))
            .groupBy("token_symbol", "day", "tx_type")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.sum("amount").cast("decimal(38,18)").alias("amount_total"),
                 F.countDistinct("user_id").alias("users")))


def user_activity_daily(ledger: DataFrame) -> DataFrame:
    """Rows, distinct tokens, buys and sells per user and UTC day."""
    return (ledger.withColumn("day", F.to_date("occurred_at"))
            .groupBy("user_id", "day")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.countDistinct("token_symbol").alias("tokens"),
                 F.count_if(F.col("tx_type") == "BUY").alias("buys"),
                 F.count_if(F.col("tx_type") == "SELL").alias("sells")))


def top_holders(holdings: DataFrame, k: int = 10) -> DataFrame:
    """Holdings ranked within their token by amount, keeping ranks up to ``k`` with ties.

    ``rank() <= k`` lets Spark cut each token to its top rows before the
    shuffle, so a token held by most users sends only a few rows per task.
    """
    w = Window.partitionBy("token_symbol").orderBy(F.col("total_amount").desc())
    return (holdings.withColumn("rank", F.rank().over(w))
            .filter(F.col("rank") <= k)
            .select("token_symbol", "user_id", "total_amount", F.col("rank").cast("int").alias("rank")))


def busiest_user(transactions: DataFrame) -> str | None:
    """The user with the most ledger rows (ties: smallest id); one value reaches the driver."""
    row = (transactions.filter(F.col("user_id").isNotNull())
           .groupBy("user_id").count()
           .orderBy(F.col("count").desc(), F.col("user_id").asc())
           .select("user_id").first())
    return row[0] if row else None
