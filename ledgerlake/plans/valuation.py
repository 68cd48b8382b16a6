"""Valuation jobs: latest prices, positions, portfolio values, gains and rankings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ledger as L
from ledgerlake.operators import prices as P
from ledgerlake.operators import valuation as V
from ledgerlake.operators.performance import daily_loss_risk
from ledgerlake.operators.ranking import dense_rank_desc
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.plans.ledger import holdings_from
from ledgerlake.sources.tables import Tables

# First midnight whose price move the risk report replays.
RISK_FIRST = datetime(2025, 3, 2, tzinfo=timezone.utc)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Newest recorded price per token."""
    return P.latest_prices(Tables(spark, root).token_prices).select("token_symbol", "price_usd", "fetched_at")


def value_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every holding valued at its token's latest price."""
    return V.value_positions(holdings_from(spark, root), P.latest_prices(Tables(spark, root).token_prices))


def value_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Total value per user at the latest prices."""
    return V.value_portfolios(holdings_from(spark, root), P.latest_prices(Tables(spark, root).token_prices))


def token_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Holders, amounts and net value per token."""
    out = V.token_exposure(holdings_from(spark, root), P.latest_prices(Tables(spark, root).token_prices))
    return out.select("token_symbol", "holders", "long_amount", "net_amount", "price_usd", "net_value_usd")


def unpriced_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Held tokens that have no recorded price."""
    t = Tables(spark, root)
    return V.unpriced_holdings(holdings_from(spark, root), t.token_prices, t.tokens).select(
        "token_symbol", "holders", "net_amount", "in_catalogue")


def portfolio_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Largest priced position per user and its share of the total value."""
    t = Tables(spark, root)
    holdings = holdings_from(spark, root)
    latest = P.latest_prices(t.token_prices)
    positions = V.value_positions(holdings, latest)
    totals = V.value_portfolios(holdings, latest)
    return V.concentration(positions, totals).select(
        "user_id", "total_value_usd", "top_token", "top_value_usd", "top_share")


def price_staleness(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last price time and its age for every catalogue token."""
    t = Tables(spark, root)
    return P.staleness(t.tokens, t.token_prices, as_of)


def hourly_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open, high, low and close per token."""
    return P.hourly_bars(Tables(spark, root).token_prices).select(
        "token_symbol", "hour_start", "open", "high", "low", "close", "ticks")


def daily_price_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily close and day-over-day return per token."""
    return P.daily_returns(Tables(spark, root).token_prices).select(
        "token_symbol", "day", "close", "prev_close", "daily_return")


def gain_24h(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """24-hour gain of each user's latest stored value against stored history."""
    history = Tables(spark, root).portfolio_values
    latest = V.latest_values(history).select("user_id", "total_value_usd")
    return V.with_gain(latest, history, as_of).select("user_id", "total_value_usd", "pct_gain_24h")


def revaluation(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Values at ``as_of`` prices and their 24-hour gains, one row per user with holdings."""
    t = Tables(spark, root)
    values = V.value_portfolios(holdings_from(spark, root), P.latest_prices(t.token_prices, as_of))
    return (V.with_gain(values, t.portfolio_values, as_of)
            .withColumn("calculated_at", F.lit(as_of)))


def revalue_portfolios(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Value every user's holdings at ``as_of`` and compute the 24-hour gain."""
    return revaluation(spark, root, as_of).select("user_id", "total_value_usd", "pct_gain_24h", "calculated_at")


def upsert_latest_values(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge a valuation run at ``as_of`` into the latest-value table, keeping stored gains."""
    t = Tables(spark, root)
    stored = V.latest_values(t.portfolio_values).select(
        "user_id", F.col("total_value_usd").alias("old_value"),
        F.col("total_value_change_24h").alias("pct_gain_24h"), F.col("calculated_at").alias("old_at"))
    run = V.value_portfolios(holdings_from(spark, root), P.latest_prices(t.token_prices))
    return V.merge_latest(stored, run, as_of)


def refresh_latest_values(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The latest-value table after a valuation run, with every user's 24-hour gain renewed."""
    return V.refresh_gains(upsert_latest_values(spark, root, as_of), Tables(spark, root).portfolio_values, as_of)


def rank_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of every user's latest stored value, highest first."""
    latest = V.latest_values(Tables(spark, root).portfolio_values).select("user_id", "total_value_usd")
    return dense_rank_desc(latest, "total_value_usd").select("user_id", "total_value_usd", "rank")


def user_portfolio_summary(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One dashboard row per valued user: positions, value, gain, rank and last activity."""
    t = Tables(spark, root)
    ledger = L.valid_ledger(t.transactions, ("created_at",))
    holdings = L.compute_holdings(ledger)
    values = V.with_gain(V.value_portfolios(holdings, P.latest_prices(t.token_prices, as_of)),
                         t.portfolio_values, as_of)
    positions = holdings.groupBy("user_id").agg(F.count_if(F.col("total_amount") != 0).alias("positions"))
    last = ledger.groupBy("user_id").agg(F.max("created_at").alias("last_activity_at"))
    ranked = dense_rank_desc(values, "total_value_usd")
    return (ranked.join(positions, "user_id", "left").join(last, "user_id", "left")
            .select("user_id", F.coalesce("positions", F.lit(0)).cast("long").alias("positions"),
                    "total_value_usd", "pct_gain_24h", "rank", "last_activity_at"))


def portfolio_risk(spark: SparkSession, root: str, first: datetime = RISK_FIRST, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The tenth greatest daily loss, and the mean of the ten greatest, that past price moves would bring on today's holdings."""
    return daily_loss_risk(holdings_from(spark, root), Tables(spark, root).token_prices, first, as_of)
