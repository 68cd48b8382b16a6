"""History jobs: portfolio values rebuilt at every midnight, a replayed valuation backfill, trade volume."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import changes as C
from ledgerlake.operators import history as H
from ledgerlake.operators import ledger as L
from ledgerlake.operators import statements as S
from ledgerlake.operators.lots import realized_gains as gains_of_sales
from ledgerlake.operators.performance import monthly_growth
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.sources.tables import Tables

# First and last midnight of the landed activity span.
SPAN_FIRST = datetime(2025, 3, 2, tzinfo=timezone.utc)
SPAN_LAST = datetime(2025, 9, 1, tzinfo=timezone.utc)
# Last midnight before the change feed begins; runs after it value a ledger that the feed has already changed.
RESTATED_LAST = datetime(2025, 8, 11, tzinfo=timezone.utc)
# First day for which investment returns are reported.
RETURNS_FIRST = datetime(2025, 3, 1, tzinfo=timezone.utc)


def value_history_at_midnights(spark: SparkSession, root: str, first: datetime = SPAN_FIRST,
                               last: datetime = SPAN_LAST) -> DataFrame:
    """Each user's exact portfolio value at every midnight, from rows the ledger had received by then."""
    t = Tables(spark, root)
    ledger = L.valid_ledger(t.transactions, ("created_at",))
    return H.values_at_midnights(ledger, t.token_prices, first, last, t.transactions.count())


def backfill_value_history(spark: SparkSession, root: str, first: datetime = SPAN_FIRST,
                           last: datetime = SPAN_LAST) -> DataFrame:
    """The midnight valuation runs replayed in order, with gains against history extended by earlier runs."""
    runs = value_history_at_midnights(spark, root, first, last)
    t = Tables(spark, root)
    history = t.portfolio_values.select("user_id", "calculated_at", "total_value_usd")
    return H.replayed_gains(runs, history, t.transactions.count())


def restate_value_history(spark: SparkSession, root: str, first: datetime = SPAN_FIRST,
                          last: datetime = RESTATED_LAST) -> DataFrame:
    """Past midnight values that corrected, added or deleted transactions change."""
    t = Tables(spark, root)
    corrected = C.apply_to_ledger(t.transactions, t.ledger_changes, (*C.LEDGER_COLUMNS, "created_at"))
    before, after = (L.valid_ledger(rows.filter("created_at is not null"), ("created_at",)) for rows in (t.transactions, corrected))
    changed = C.applicable_changes(t.ledger_changes).select(F.col("_id").alias("id")).distinct()
    return H.restated_values(before, after, changed, t.token_prices, first, last, t.transactions.count())


def portfolio_performance(spark: SparkSession, root: str, first: datetime = RETURNS_FIRST,
                          until: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly investment return of each user, free of deposits and withdrawals."""
    t = Tables(spark, root)
    return monthly_growth(L.valid_ledger(t.transactions, ("occurred_at",)), t.token_prices, first, until, t.transactions.count())


def valued_trade_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily USD volume of buys and sells per token at the price in force when each occurred."""
    t = Tables(spark, root)
    trades = (L.valid_ledger(t.transactions, ("occurred_at",))
              .filter(F.col("tx_type").isin("BUY", "SELL"))
              .select("token_symbol", "occurred_at", "amount"))
    return H.trade_volume(H.prices_at_trades(trades, t.token_prices))


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Every sale matched with the user's oldest unsold purchases of the token, and its gain."""
    t = Tables(spark, root)
    trades = L.valid_ledger(t.transactions.filter(F.col("tx_type").isin("BUY", "SELL")), ("occurred_at",)).drop("signed_amount")
    return gains_of_sales(H.prices_at_trades(trades, t.token_prices))


def monthly_statements(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Opening value, net flow, market gain and closing value per user and month before ``as_of``."""
    t = Tables(spark, root)
    return S.monthly_statements(L.valid_ledger(t.transactions, ("occurred_at",)), t.token_prices, as_of)


def holdings_by_token_daily(spark: SparkSession, root: str) -> DataFrame:
    """Users with a balance and the net amount held, per token and day."""
    return S.holders_daily(L.valid_ledger(Tables(spark, root).transactions, ("occurred_at",)))
