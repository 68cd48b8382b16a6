"""Valuation operators: positions, portfolio totals, gains and exposure.

Prices are keyed by token, so the latest-price side of every join has one row
per token and is broadcast after its size is checked; the holdings side never
shuffles by token, which matters because one token carries a large share of
all holdings.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_value, exact_value_sum_aggs, pct_gain, round_parts
from ledgerlake.operators.joins import checked_broadcast


def value_positions(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Each holding with its token's price and exact value; both null when unpriced."""
    p = checked_broadcast(prices.select("token_symbol", "price_usd"))
    return (holdings.join(p, "token_symbol", "left")
            .select("user_id", "token_symbol", "total_amount", "price_usd",
                    exact_value("total_amount", "price_usd").alias("value_usd")))


def value_portfolios(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Exact total value per user, unpriced holdings adding 0, rounded once to 10 places."""
    p = checked_broadcast(prices.select("token_symbol", "price_usd"))
    hi, lo = exact_value_sum_aggs("total_amount", "price_usd")
    return (holdings.join(p, "token_symbol", "left")
            .groupBy("user_id").agg(hi, lo)
            .select("user_id", round_parts(F.col("_hi"), F.col("_lo")).alias("total_value_usd")))


def latest_values(portfolio_values: DataFrame) -> DataFrame:
    """Each user's most recent stored valuation row."""
    return (portfolio_values.groupBy("user_id")
            .agg(F.max_by(F.struct("total_value_usd", "total_value_change_24h"), "calculated_at").alias("_r"),
                 F.max("calculated_at").alias("calculated_at"))
            .select("user_id", "_r.total_value_usd", "_r.total_value_change_24h", "calculated_at"))


def baselines(history: DataFrame, as_of: datetime, column: str = "baseline") -> DataFrame:
    """Per user, the stored value with the greatest ``calculated_at`` at or before ``as_of − 24h``.

    One cut-off serves every user, so the as-of join reduces to a filter and a
    per-user ``max_by``; no age limit applies.
    """
    cutoff = as_of - timedelta(hours=24)
    return (history.filter(F.col("calculated_at") <= F.lit(cutoff))
            .groupBy("user_id")
            .agg(F.max_by("total_value_usd", "calculated_at").alias(column)))


def with_gain(values: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``pct_gain_24h`` to per-user ``total_value_usd`` against ``history``."""
    return (values.join(baselines(history, as_of), "user_id", "left")
            .withColumn("pct_gain_24h", pct_gain("total_value_usd", "baseline"))
            .drop("baseline"))


def token_exposure(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Holders, long and net amounts per token and the net value at the latest price."""
    per_token = (holdings.groupBy("token_symbol")
                 .agg(F.count_if(F.col("total_amount") > 0).alias("holders"),
                      F.coalesce(F.sum(F.when(F.col("total_amount") > 0, F.col("total_amount"))),
                                 F.lit(0).cast("decimal(38,18)")).cast("decimal(38,18)").alias("long_amount"),
                      F.sum("total_amount").cast("decimal(38,18)").alias("net_amount")))
    p = checked_broadcast(prices.select("token_symbol", "price_usd"))
    return (per_token.join(p, "token_symbol", "left")
            .withColumn("net_value_usd", exact_value("net_amount", "price_usd")))


def unpriced_holdings(holdings: DataFrame, token_prices: DataFrame, tokens: DataFrame) -> DataFrame:
    """Tokens held but never priced: holders with a non-zero amount, net amount, catalogue membership."""
    priced = token_prices.select("token_symbol").distinct()
    catalogue = tokens.select(F.col("symbol").alias("token_symbol")).distinct().withColumn("in_catalogue", F.lit(True))
    return (holdings.join(priced, "token_symbol", "left_anti")
            .groupBy("token_symbol")
            .agg(F.count_if(F.col("total_amount") != 0).alias("holders"),
                 F.sum("total_amount").cast("decimal(38,18)").alias("net_amount"))
            .join(checked_broadcast(catalogue), "token_symbol", "left")
            .withColumn("in_catalogue", F.coalesce("in_catalogue", F.lit(False))))


def concentration(positions: DataFrame, totals: DataFrame) -> DataFrame:
    """Largest priced position per user (ties: smallest symbol) and its share of the total."""
    w = Window.partitionBy("user_id").orderBy(F.col("value_usd").desc(), F.col("token_symbol").asc())
    top = (positions.filter(F.col("value_usd").isNotNull())
           .withColumn("_n", F.row_number().over(w))
           .filter(F.col("_n") == 1)
           .select("user_id", F.col("token_symbol").alias("top_token"), F.col("value_usd").alias("top_value_usd")))
    return (totals.join(top, "user_id", "left")
            .withColumn("top_share",
                        F.when(F.col("total_value_usd") > 0,
                               F.col("top_value_usd").cast("double") / F.col("total_value_usd").cast("double"))))


def refresh_gains(latest: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Renew ``pct_gain_24h`` of every latest value; users without a baseline keep the stored gain."""
    renewed = F.when(F.col("baseline").isNull(), F.col("pct_gain_24h")).otherwise(pct_gain("total_value_usd", "baseline"))
    return (latest.join(baselines(history, as_of), "user_id", "left")
            .select("user_id", "total_value_usd", renewed.alias("pct_gain_24h"), "calculated_at"))


def merge_latest(stored: DataFrame, run: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert a valuation run into the latest-value table.

    ``stored`` has ``user_id, old_value, pct_gain_24h, old_at``; ``run`` has
    ``user_id, total_value_usd``. Valued users take the new value and ``as_of``
    and keep their stored gain; everyone else keeps their row.
    """
    in_run = F.col("total_value_usd").isNotNull()
    return (stored.join(run, "user_id", "full_outer")
            .select("user_id",
                    F.when(in_run, F.col("total_value_usd")).otherwise(F.col("old_value"))
                    .cast("decimal(38,10)").alias("total_value_usd"),
                    F.col("pct_gain_24h").cast("decimal(38,10)").alias("pct_gain_24h"),
                    F.when(in_run, F.lit(as_of)).otherwise(F.col("old_at")).alias("calculated_at")))
