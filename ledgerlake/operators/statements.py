"""Reports that carry balances forward over quiet periods: monthly statements and daily holders per token.

Changes are summed per holding and period before any window, so a window sees
at most one row per period however busy the holding is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_value_sum_aggs, round_parts
from ledgerlake.operators.history import prices_at_trades
from ledgerlake.operators.ledger import daily_balances

USD = "decimal(38,10)"


def _month(ts: Column | str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def first_prices(token_prices: DataFrame) -> DataFrame:
    """The earliest price of each token, which stands in before a token was first priced."""
    return token_prices.groupBy("token_symbol").agg(F.min_by("price_usd", "fetched_at").alias("_first"))


def month_end_prices(token_prices: DataFrame, last: Column) -> DataFrame:
    """Price of each token in force at the end of every month up to ``last``, from its first priced month."""
    at_start = F.to_timestamp(_month("fetched_at")) == F.col("fetched_at")
    month = F.when(at_start, F.add_months(_month("fetched_at"), -1)).otherwise(_month("fetched_at"))
    closes = (token_prices.withColumn("month", month).filter(F.col("month") <= last)
              .groupBy("token_symbol", "month").agg(F.max_by("price_usd", "fetched_at").alias("_price")))
    until = F.coalesce(F.add_months(F.lead("month").over(Window.partitionBy("token_symbol").orderBy("month")), -1), last)
    return (closes.withColumn("_until", until)
            .select("token_symbol", "_price", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("month")))


def monthly_statements(ledger: DataFrame, token_prices: DataFrame, as_of: datetime) -> DataFrame:
    """Opening value, net inflow, market gain and closing value per user and month before ``as_of``.

    ``ledger`` has valid rows with ``occurred_at`` and ``signed_amount``;
    ``as_of`` is the start of a month. Rows are valued at the price in force,
    or at the token's earliest price before that; unpriced tokens add nothing.
    """
    last = F.add_months(F.to_date(F.lit(as_of)), -1)
    rows = ledger.filter(F.col("occurred_at") < F.lit(as_of)).withColumn("month", _month("occurred_at"))
    earliest = first_prices(token_prices)

    holding = Window.partitionBy("user_id", "token_symbol").orderBy("month")
    balances = (rows.groupBy("user_id", "token_symbol", "month").agg(F.sum("signed_amount").cast("decimal(38,18)").alias("_change"))
                .select("user_id", "token_symbol",
                        F.sum("_change").over(holding.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,18)").alias("_held"),
                        "month", F.coalesce(F.add_months(F.lead("month").over(holding), -1), last).alias("_until"))
                .select("user_id", "token_symbol", "_held",
                        F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    hi, lo = exact_value_sum_aggs("_held", F.coalesce("_price", "_first"))
    closings = (balances.join(month_end_prices(token_prices, last), ["token_symbol", "month"], "left")
                .join(earliest, "token_symbol", "left")
                .groupBy("user_id", "month").agg(hi, lo)
                .select("user_id", "month", round_parts(F.col("_hi"), F.col("_lo")).alias("closing_usd")))

    moved = rows.select("user_id", "token_symbol", "month", "occurred_at", "signed_amount")
    hi, lo = exact_value_sum_aggs("signed_amount", F.coalesce("price_usd", "_first"))
    flows = (prices_at_trades(moved, token_prices).join(earliest, "token_symbol", "left")
             .groupBy("user_id", "month").agg(hi, lo)
             .select("user_id", "month", round_parts(F.col("_hi"), F.col("_lo")).alias("_flow")))

    zero = F.lit(0).cast(USD)
    opening = F.coalesce(F.lag("closing_usd").over(Window.partitionBy("user_id").orderBy("month")), zero)
    narrow = (lambda name: F.col(name).cast("decimal(35,10)"))
    return (closings.join(flows, ["user_id", "month"], "left")
            .select("user_id", "month", opening.alias("opening_usd"), F.coalesce("_flow", zero).alias("net_flow_usd"), "closing_usd")
            .select("user_id", "month", "opening_usd", "net_flow_usd",
                    (narrow("closing_usd") - narrow("opening_usd") - narrow("net_flow_usd")).cast(USD).alias("market_gain_usd"),
                    "closing_usd"))


def holders_daily(ledger: DataFrame) -> DataFrame:
    """Holders with a balance and net amount per token and day, quiet days included.

    Only the days on which a user's balance leaves or reaches zero change the
    number of holders, so no balance is repeated over the days between.
    """
    held, held_before = F.col("balance") != 0, F.col("balance") != F.col("net_change")
    changes = (daily_balances(ledger).groupBy("token_symbol", "day")
               .agg(F.sum(held.cast("int") - held_before.cast("int")).alias("_joined"),
                    F.sum("net_change").cast("decimal(38,18)").alias("_net")))
    last = ledger.agg(F.max(F.to_date("occurred_at"))).first()[0]
    by_day = Window.partitionBy("token_symbol").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last).cast("date"))
    return (changes.select("token_symbol", F.sum("_joined").over(so_far).alias("holders"),
                           F.sum("_net").over(so_far).cast("decimal(38,18)").alias("net_amount"),
                           "day", until.alias("_until"))
            .select("token_symbol", F.explode(F.sequence("day", "_until")).alias("day"), "holders", "net_amount"))
