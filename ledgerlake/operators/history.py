"""Time-series operators: values at a series of instants, replayed gains and valued trade volume.

Balances and prices are carried forward between the instants at which they
change, so no operator joins every ledger row to every instant. Windows run
per holding or per token over one row per day or per hour, which bounds each
window partition by the length of the time span rather than by data volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import (exact_value_sum_aggs, group_sums, grouped_parts, pct_gain, price_groups,
                                        quantity_groups, round_parts)
from ledgerlake.operators.joins import checked_broadcast

# Ledger rows whose users share a partition where values of all days are built.
ROWS_PER_PART = 200_000


def one_day() -> Column:
    return F.expr("INTERVAL 1 DAY")


def next_midnight_at_or_after(ts: Column) -> Column:
    """The first UTC midnight not before ``ts``."""
    day = F.date_trunc("day", ts)
    return F.when(ts == day, day).otherwise(day + one_day())


def next_midnight_after(ts: Column) -> Column:
    """The first UTC midnight strictly after ``ts``."""
    return F.date_trunc("day", ts) + one_day()


def daily_prices(token_prices: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Price of each token at every midnight from ``first`` to ``last``: its latest fetch at or before it.

    One row per token and midnight from the token's first priced midnight,
    so the table is bounded by tokens times days.
    """
    first_lit, last_lit = F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")
    at = F.greatest(next_midnight_at_or_after(F.col("fetched_at")), first_lit)
    closes = (token_prices.filter(F.col("fetched_at") <= last_lit)
              .withColumn("as_of", at)
              .groupBy("token_symbol", "as_of")
              .agg(F.max_by("price_usd", "fetched_at").alias("price_usd")))
    spans = closes.groupBy("token_symbol").agg(F.min("as_of").alias("_from"))
    grid = spans.select("token_symbol", F.explode(F.sequence("_from", last_lit, one_day())).alias("as_of"))
    w = Window.partitionBy("token_symbol").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(closes, ["token_symbol", "as_of"], "left")
            .withColumn("price_usd", F.last("price_usd", ignorenulls=True).over(w)))


def of_one_user(df: DataFrame, rows: int = 0) -> DataFrame:
    """``df`` with all rows of a user in one partition, so that later steps per user need no further shuffle.

    ``rows`` is the size of the ledger. A partition's users have a row for
    every day later on, so large ledgers get more partitions than usual.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, rows // ROWS_PER_PART), "user_id")


def changes_by_midnight(ledger: DataFrame, first: datetime, last: datetime, *sums: Column, time_col: str = "created_at") -> DataFrame:
    """Sums over the ledger rows of each holding that count from the same midnight on, one row per holding and midnight.

    A row counts at midnight ``D`` when ``time_col < D``.
    """
    return (ledger.withColumn("as_of", F.greatest(next_midnight_after(F.col(time_col)), F.lit(first).cast("timestamp")))
            .filter(F.col("as_of") <= F.lit(last).cast("timestamp"))
            .groupBy("user_id", "token_symbol", "as_of").agg(*sums))


def _values(balances: DataFrame, token_prices: DataFrame, first: datetime, last: datetime, *amounts: str) -> DataFrame:
    """Exact values of ``amounts`` per user and midnight under the same names, null where no ``<name>_rows`` is true.

    ``balances`` has one row per holding and change, in force from ``as_of`` to
    ``_until``, with all rows of a user in one partition. Each is repeated for
    its days, so amounts and prices are split for the sums beforehand.
    """
    prices = daily_prices(token_prices, first, last).select(
        "token_symbol", "as_of", *(group.alias(f"_price{n}") for n, group in enumerate(price_groups("price_usd"))))
    price = [F.col(f"_price{n}") for n in range(3)]
    split = [group.alias(f"{name}{n}") for name in amounts for n, group in enumerate(quantity_groups(name))]
    days = balances.select("user_id", "token_symbol", *split, *(f"{name}_rows" for name in amounts),
                           F.explode(F.sequence("as_of", "_until", one_day())).alias("as_of"))
    sums = [total.alias(f"{name}_sum{k}") for name in amounts
            for k, total in enumerate(group_sums([F.col(f"{name}{n}") for n in range(6)], price))]
    return (days.join(checked_broadcast(prices, max_rows=5_000_000), ["token_symbol", "as_of"], "left")
            .groupBy("user_id", "as_of").agg(*sums, *(F.max(f"{name}_rows").alias(f"{name}_rows") for name in amounts))
            .select("user_id", "as_of", *(f"{name}_rows" for name in amounts),
                    *(part.alias(f"{name}{end}") for name in amounts
                      for end, part in zip(("_hi", "_lo"), grouped_parts([F.col(f"{name}_sum{k}") for k in range(8)]))))
            .select("user_id", "as_of", *(F.when(F.col(f"{name}_rows"), round_parts(F.col(f"{name}_hi"), F.col(f"{name}_lo"))).alias(name)
                                          for name in amounts)))


def values_at_midnights(ledger: DataFrame, token_prices: DataFrame, first: datetime, last: datetime, rows: int = 0) -> DataFrame:
    """Exact portfolio value per user at every midnight at which the user has a holding.

    All values of a user are in one partition; ``rows`` is the size of the ledger, if known.
    """
    changes = of_one_user(changes_by_midnight(ledger, first, last, F.sum("signed_amount").cast("decimal(38,18)").alias("_change")), rows)
    w = Window.partitionBy("user_id", "token_symbol").orderBy("as_of")
    balances = changes.select("user_id", "token_symbol", "as_of", F.lit(True).alias("_held_rows"),
                              F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,18)").alias("_held"),
                              F.coalesce(F.lead("as_of").over(w) - one_day(), F.lit(last).cast("timestamp")).alias("_until"))
    return (_values(balances, token_prices, first, last, "_held")
            .withColumnRenamed("_held", "total_value_usd"))


def restated_values(before: DataFrame, after: DataFrame, changed: DataFrame, token_prices: DataFrame, first: datetime,
                    last: datetime, rows: int = 0) -> DataFrame:
    """Midnight values that differ between two states of the ledger, with the old and the new value.

    ``before`` and ``after`` are valid ledger rows; ``changed`` has the ``id`` of
    every transaction that may differ between them. Only users who own such a
    transaction on either side are valued, both states side by side and from
    the first midnight at which their holdings differ.
    """
    none = F.lit(None).cast("decimal(38,18)")
    both = (before.select("id", "user_id", "token_symbol", "created_at", F.col("signed_amount").alias("_old"), none.alias("_new"))
            .unionByName(after.select("id", "user_id", "token_symbol", "created_at", none.alias("_old"), F.col("signed_amount").alias("_new"))))
    owners = both.join(changed, "id", "left_semi").select("user_id").distinct()
    names = ("_old", "_new")
    sums = [agg for name in names for agg in (F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,18)").alias(name), F.count(name).alias(f"{name}_rows"))]
    changes = of_one_user(changes_by_midnight(both.join(owners, "user_id", "left_semi"), first, last, *sums), rows)
    w = Window.partitionBy("user_id", "token_symbol").orderBy("as_of")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    differs = (F.col("_old") != F.col("_new")) | (F.col("_old_rows") != F.col("_new_rows"))
    balances = (changes.withColumn("_from", F.min(F.when(differs, F.col("as_of"))).over(Window.partitionBy("user_id")))
                .select("user_id", "token_symbol", F.greatest("as_of", "_from").alias("as_of"), "_from",
                        *(F.sum(name).over(so_far).cast("decimal(38,18)").alias(name) for name in names),
                        *((F.sum(f"{name}_rows").over(so_far) > 0).alias(f"{name}_rows") for name in names),
                        F.coalesce(F.lead("as_of").over(w) - one_day(), F.lit(last).cast("timestamp")).alias("_until"))
                .filter("_from <= _until"))
    known = (lambda name: F.coalesce(name, F.lit(0)).cast("decimal(37,10)"))
    return (_values(balances, token_prices, first, last, *names)
            .withColumnsRenamed({"_old": "old_value_usd", "_new": "new_value_usd"})
            .filter(~F.col("old_value_usd").eqNullSafe(F.col("new_value_usd")))
            .select("user_id", "as_of", "old_value_usd", "new_value_usd",
                    (known("new_value_usd") - known("old_value_usd")).cast("decimal(38,10)").alias("change_usd")))


def replayed_gains(runs: DataFrame, history: DataFrame, rows: int = 0) -> DataFrame:
    """Gains of runs replayed in time order, each measured against history extended by earlier runs.

    ``runs`` has ``user_id, as_of, total_value_usd``; ``history`` has
    ``user_id, calculated_at, total_value_usd``. The baseline of a run at ``D``
    is the newest row at or before ``D − 24h`` among the stored history and
    the runs themselves, a run before a stored row of the same time. One window
    over each user's rows in time order finds it.
    """
    stored = history.select("user_id", F.lit(None).cast("timestamp").alias("as_of"), "total_value_usd",
                            (F.unix_micros("calculated_at") * 2).alias("_at"))
    appended = runs.select("user_id", "as_of", "total_value_usd", (F.unix_micros("as_of") * 2 + 1).alias("_at"))
    day = 2 * 24 * 3600 * 1_000_000
    earlier = Window.partitionBy("user_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -day)
    return (appended.unionByName(of_one_user(stored, rows))
            .withColumn("_base", F.last("total_value_usd", ignorenulls=True).over(earlier))
            .filter("as_of is not null")
            .select("user_id", "as_of", "total_value_usd",
                    pct_gain("total_value_usd", "_base").alias("pct_gain_24h")))


def prices_at_trades(trades: DataFrame, token_prices: DataFrame, bucket: str = "minute") -> DataFrame:
    """Each trade with the token's latest price fetched at or before it (null when none).

    Time is cut into buckets (minutes by default). Inside a bucket a forward
    fill over the trades and ticks of one token-bucket finds the latest tick;
    before that, the carried-in price is the last tick of the latest earlier
    bucket, found by a forward fill over one row per token and bucket. Small
    buckets keep a heavily traded token's windows small.
    """
    hour = F.date_trunc(bucket, F.col("t"))
    ticks = token_prices.select("token_symbol", F.col("fetched_at").alias("t"), F.col("price_usd").alias("_p")) \
        .withColumn("_h", hour)
    rows = trades.withColumn("t", F.col("occurred_at")).withColumn("_h", hour)
    last_tick = ticks.groupBy("token_symbol", "_h").agg(F.max_by("_p", "t").alias("_p"))
    trade_hours = rows.select("token_symbol", "_h").distinct()
    by_hour = Window.partitionBy("token_symbol").orderBy("_h", "_k").rowsBetween(Window.unboundedPreceding, 0)
    carry = (trade_hours.select("token_symbol", "_h", F.lit(None).cast("decimal(38,10)").alias("_p"), F.lit(0).alias("_k"))
             .unionByName(last_tick.withColumn("_k", F.lit(1)))
             .withColumn("_carry", F.last("_p", ignorenulls=True).over(by_hour))
             .filter(F.col("_k") == 0)
             .select("token_symbol", "_h", "_carry"))
    in_hour = Window.partitionBy("token_symbol", "_h").orderBy("t", "_k").rowsBetween(Window.unboundedPreceding, 0)
    trade_cols = list(trades.columns)
    marked = (rows.withColumn("_k", F.lit(1)).withColumn("_p", F.lit(None).cast("decimal(38,10)"))
              .unionByName(ticks.withColumn("_k", F.lit(0)), allowMissingColumns=True)
              .withColumn("_intra", F.last("_p", ignorenulls=True).over(in_hour))
              .filter(F.col("_k") == 1))
    return (marked.join(carry, ["token_symbol", "_h"], "left")
            .select(*trade_cols, F.coalesce("_intra", "_carry").alias("price_usd")))


def trade_volume(priced_trades: DataFrame) -> DataFrame:
    """Trades, unpriced trades and exact USD volume per token and UTC day."""
    hi, lo = exact_value_sum_aggs("amount", "price_usd")
    return (priced_trades.withColumn("day", F.to_date("occurred_at"))
            .groupBy("token_symbol", "day")
            .agg(F.count(F.lit(1)).alias("trades"), F.count_if(F.col("price_usd").isNull()).alias("unpriced_trades"),
                 hi, lo)
            .select("token_symbol", "day", "trades", "unpriced_trades",
                    round_parts(F.col("_hi"), F.col("_lo")).alias("volume_usd")))
