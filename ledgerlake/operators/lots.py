"""First-in, first-out matching of sales with earlier purchases.

Nothing is looped over. A running balance that never falls below zero gives
the part of each sale that earlier purchases cover. Purchases and covered sales
are then laid along one axis of units: the n-th unit sold is the n-th unit
bought. Their ends cut the axis into segments, each with one purchase and one
sale, so there are never more segments than trades. All of it runs after one
shuffle by user and token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_value, exact_value_sum_aggs, round_parts

UNITS = "decimal(36,18)"


def _running(c: Column, w) -> Column:
    return F.sum(c).over(w).cast(UNITS)


def realized_gains(trades: DataFrame) -> DataFrame:
    """One row per sale with its covered amount, proceeds, cost and gain.

    ``trades`` has ``id, user_id, token_symbol, tx_type`` (BUY or SELL),
    ``amount, occurred_at, price_usd``. A missing price of the sale or of a
    purchase it uses makes the figures that need it null; a sale that nothing
    covers has zeros.
    """
    key = ("user_id", "token_symbol")
    is_buy = F.col("tx_type") == "BUY"
    amount = F.col("amount").cast(UNITS)
    zero = F.lit(0).cast(UNITS)
    by_time = Window.partitionBy(*key).orderBy("occurred_at", "tx_type", "id")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    held = (trades.withColumn("_net", _running(F.when(is_buy, amount).otherwise(zero - amount), so_far))
            .withColumn("_left", (F.col("_net") - F.least(F.min("_net").over(so_far), zero)).cast(UNITS)))
    before = F.coalesce(F.lag("_left").over(by_time), zero)
    covered = (held.withColumn("_matched", F.when(is_buy, zero).otherwise((before - F.col("_left")).cast(UNITS)))
               .withColumn("_end", F.when(is_buy, _running(F.when(is_buy, amount), so_far))
                           .otherwise(_running(F.col("_matched"), so_far)))
               .withColumn("_uncovered", ~is_buy & (F.col("_matched") == 0)))
    # From the last unit to the first, the latest purchase and sale seen are those that a segment belongs to.
    backwards = Window.partitionBy(*key, "_uncovered").orderBy(F.col("_end").desc(), "tx_type", "id")
    seen = backwards.rowsBetween(Window.unboundedPreceding, 0)
    sale = F.struct("id", "occurred_at", F.col("amount").alias("amount"), F.col("_matched").alias("matched"),
                    F.col("price_usd").alias("price"))
    segments = covered.select(
        *key,
        F.when(F.col("_uncovered"), zero)
        .otherwise((F.col("_end") - F.coalesce(F.lead("_end").over(backwards), zero)).cast(UNITS)).alias("_units"),
        F.last(F.when(~is_buy, sale), ignorenulls=True).over(seen).alias("_sale"),
        F.last(F.when(is_buy, F.struct("price_usd")), ignorenulls=True).over(seen).alias("_buy"))
    hi, lo = exact_value_sum_aggs("_units", "_buy.price_usd")
    unpriced = F.count_if((F.col("_units") > 0) & F.col("_buy.price_usd").isNull()).alias("_unpriced")
    matched, usd = F.col("_sale.matched"), "decimal(38,10)"
    return (segments.filter(F.col("_sale").isNotNull())
            .groupBy(*key, "_sale").agg(hi, lo, unpriced)
            .select("_sale.id", *key, "_sale.occurred_at", "_sale.amount", matched.cast("decimal(38,18)").alias("matched_amount"),
                    F.when(matched == 0, F.lit(0).cast(usd)).otherwise(exact_value(matched, F.col("_sale.price")))
                    .alias("proceeds_usd"),
                    F.when(F.col("_unpriced") == 0, round_parts(F.col("_hi"), F.col("_lo"))).alias("cost_usd"))
            .withColumn("gain_usd", (F.col("proceeds_usd").cast("decimal(37,10)") - F.col("cost_usd").cast("decimal(37,10)"))
                        .cast(usd)))
