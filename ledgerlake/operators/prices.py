"""Price history operators: latest price, bars, returns and staleness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_prices(token_prices: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Newest price per token, optionally among prices fetched at or before ``as_of``.

    ``(token_symbol, fetched_at)`` is unique, so ``max_by`` is determined; it
    plans as a hash aggregate with a partial step before the shuffle.
    """
    prices = token_prices if as_of is None else token_prices.filter(F.col("fetched_at") <= F.lit(as_of))
    return (prices.groupBy("token_symbol")
            .agg(F.max_by("price_usd", "fetched_at").alias("price_usd"),
                 F.max("fetched_at").alias("fetched_at")))


def hourly_bars(token_prices: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count per token and UTC hour."""
    return (token_prices.withColumn("hour_start", F.date_trunc("hour", "fetched_at"))
            .groupBy("token_symbol", "hour_start")
            .agg(F.min_by("price_usd", "fetched_at").alias("open"),
                 F.max("price_usd").alias("high"),
                 F.min("price_usd").alias("low"),
                 F.max_by("price_usd", "fetched_at").alias("close"),
                 F.count(F.lit(1)).alias("ticks")))


def daily_returns(token_prices: DataFrame) -> DataFrame:
    """Daily close per token and its return against the previous priced day.

    The lag window runs over one row per token and day, so its partitions are
    bounded by the number of calendar days, not by the number of ticks.
    """
    closes = (token_prices.withColumn("day", F.to_date("fetched_at"))
              .groupBy("token_symbol", "day")
              .agg(F.max_by("price_usd", "fetched_at").alias("close")))
    w = Window.partitionBy("token_symbol").orderBy("day")
    prev = F.lag("close").over(w)
    return (closes.withColumn("prev_close", prev)
            .withColumn("daily_return",
                        F.when(F.col("prev_close") != 0,
                               F.col("close").cast("double") / F.col("prev_close").cast("double") - 1.0)))


def staleness(tokens: DataFrame, token_prices: DataFrame, as_of: datetime) -> DataFrame:
    """Last fetch at or before ``as_of`` and its age in whole seconds, for every catalogue token."""
    last = (token_prices.filter(F.col("fetched_at") <= F.lit(as_of))
            .groupBy("token_symbol").agg(F.max("fetched_at").alias("last_fetched_at")))
    micros = F.unix_micros(F.lit(as_of)) - F.unix_micros("last_fetched_at")
    whole_seconds = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    return (tokens.select("symbol", "is_active")
            .join(last, F.col("symbol") == F.col("token_symbol"), "left")
            .select("symbol", "is_active", "last_fetched_at", whole_seconds.alias("age_seconds")))
