"""Return and risk of portfolios over time, free of what users move in and out.

Both work on one row per user and day at most; ledger rows are summed before
any price is applied.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_value_sum_aggs, round_parts
from ledgerlake.operators.history import daily_prices, of_one_user, one_day, prices_at_trades, values_at_midnights
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.operators.statements import first_prices


def priced_from_the_start(token_prices: DataFrame) -> DataFrame:
    """Price history in which each token's earliest price also holds at all times before it."""
    early = first_prices(token_prices).select("token_symbol", F.col("_first").alias("price_usd"),
                                              F.expr("TIMESTAMP '0001-01-01 00:00:00'").alias("fetched_at"))
    return token_prices.select("token_symbol", "price_usd", "fetched_at").unionByName(early)


def monthly_growth(ledger: DataFrame, token_prices: DataFrame, first: datetime, until: datetime, rows: int = 0) -> DataFrame:
    """Growth factor per user and month: the product of the month's daily factors, from ``first`` up to before ``until``.

    ``ledger`` has valid rows with ``occurred_at`` and ``signed_amount``. A day's
    factor is what the user ended with or took out, divided by what the user
    began with or brought in. Days on which either is not positive are left
    out; ``counted_days`` says how many were not.
    """
    prices = priced_from_the_start(token_prices)
    values = values_at_midnights(ledger.withColumn("created_at", F.col("occurred_at")), prices, first, until, rows)

    inward = (F.col("signed_amount") > 0) == (F.col("price_usd") > 0)
    moves = prices_at_trades(ledger.filter((F.col("occurred_at") >= F.lit(first)) & (F.col("occurred_at") < F.lit(until)))
                             .select("user_id", "token_symbol", "occurred_at", "signed_amount"), prices)
    hi, lo = exact_value_sum_aggs("signed_amount", "price_usd")
    moved = (of_one_user(moves.filter("price_usd is not null")
                         .groupBy("user_id", F.to_date("occurred_at").alias("day"), inward.alias("_in")).agg(hi, lo), rows)
             .withColumn("_usd", F.abs(round_parts(F.col("_hi"), F.col("_lo")))))

    # A value at midnight ends one day and begins the next.
    usd = (lambda name, when=F.lit(True): F.when(when, F.col(name)).cast("decimal(37,10)"))
    day, value, none = F.to_date("as_of"), usd("total_value_usd"), F.lit(None).cast("decimal(37,10)")
    part = (lambda on, before, after: F.struct(on.alias("day"), before.alias("_before"), after.alias("_after")))
    held = values.select("user_id", F.inline(F.array(part(day, value, none), part(F.date_sub(day, 1), none, value))))
    days = (held.unionByName(moved.select("user_id", "day", usd("_usd", F.col("_in")).alias("_before"), usd("_usd", ~F.col("_in")).alias("_after")))
            .filter((F.col("day") >= F.to_date(F.lit(first))) & (F.col("day") < F.to_date(F.lit(until))))
            .groupBy("user_id", "day").agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
            .filter("_before > 0 and _after > 0"))
    factor = F.col("_after").cast("double") / F.col("_before").cast("double")
    return (days.groupBy("user_id", F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("counted_days"), F.product(factor).alias("growth")))


def daily_moves(token_prices: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Per token, what one unit at its price at ``last`` gains on each day's relative price move, as an array by day.

    The days end at the midnights from ``first`` to ``last``. A move is 0 where
    a price is missing or the earlier one is not positive.
    """
    by_day = Window.partitionBy("token_symbol").orderBy("as_of")
    price = F.col("price_usd").cast("double")
    earlier = F.lag(price).over(by_day)
    moves = (daily_prices(token_prices, first - timedelta(days=1), last)
             .select("token_symbol", "as_of", price.alias("_price"), F.when(earlier > 0, price / earlier - 1).alias("_move")))
    days = F.sequence(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"), one_day())
    return (moves.groupBy("token_symbol")
            .agg(F.max_by("_price", "as_of").alias("_price"), F.map_from_entries(F.collect_list(F.struct("as_of", "_move"))).alias("_moves"))
            .select("token_symbol", F.transform(days, lambda day: F.coalesce(F.try_element_at("_moves", day), F.lit(0.0)) * F.col("_price")).alias("_gains")))


def daily_loss_risk(holdings: DataFrame, token_prices: DataFrame, first: datetime, last: datetime, worst: int = 10) -> DataFrame:
    """What each portfolio would lose if the price moves of past days came again: the ``worst``-th greatest loss and the mean up to it.

    The losses of all days are summed side by side in one row per user, so a
    holding is never repeated for each day.
    """
    days = (last - first).days + 1
    gains = holdings.join(checked_broadcast(daily_moves(token_prices, first, last)), "token_symbol", "left")
    amount = F.col("total_amount").cast("double")
    sums = gains.groupBy("user_id").agg(*[F.sum(amount * F.col("_gains")[n]).alias(f"_{n}") for n in range(days)])
    losses = F.array(*[F.lit(0.0) - F.coalesce(f"_{n}", F.lit(0.0)) for n in range(days)])
    return (sums.select("user_id", F.slice(F.sort_array(losses, asc=False), 1, worst).alias("_worst"))
            .select("user_id", F.element_at("_worst", -1).alias("value_at_risk_usd"),
                    (F.aggregate("_worst", F.lit(0.0), lambda total, loss: total + loss) / F.size("_worst")).alias("expected_shortfall_usd")))
