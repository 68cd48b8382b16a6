"""Token catalogue: priceable tokens and seeding new listings.

Seeding takes candidates in a fixed order and adds one unless its symbol, or
its non-null provider id, is already taken by an existing token or by an
earlier added candidate. That greedy rule is decided in rounds of plain
aggregates: a candidate that comes first among the undecided candidates
sharing its symbol and among those sharing its provider id can be added, and
every undecided candidate that shares a key with it is then rejected. The
first undecided candidate overall is always decided, so the rounds end; each
round's state is checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import state_root

CATALOGUE_COLUMNS = ("symbol", "name", "coingecko_id", "decimals", "is_active")
DEFAULT_DECIMALS = 18


def priceable(tokens: DataFrame) -> DataFrame:
    """Active tokens that have a provider id."""
    return (tokens.filter(F.col("is_active") & F.col("coingecko_id").isNotNull())
            .select("symbol", "coingecko_id"))


def _first_per(undecided: DataFrame, key: str) -> DataFrame:
    return (undecided.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.min("_ord").alias("_ord")))


def seed(tokens: DataFrame, listings: DataFrame) -> DataFrame:
    """The catalogue after adding the candidates of ``listings`` that take no used symbol or provider id."""
    spark = tokens.sparkSession
    state_root(spark)
    existing = tokens.select(*CATALOGUE_COLUMNS)
    used_ids = existing.filter(F.col("coingecko_id").isNotNull()).select("coingecko_id").distinct()
    order = F.struct(F.col("listed_at"), F.col("symbol"), F.col("coingecko_id"), F.monotonically_increasing_id())
    candidates = (listings.withColumn("_ord", order)
                  .join(existing.select("symbol"), "symbol", "left_anti")
                  .join(used_ids, "coingecko_id", "left_anti")
                  .withColumn("_status", F.lit(None).cast("string"))
                  .checkpoint(eager=True))
    while True:
        undecided = candidates.filter(F.col("_status").isNull())
        if undecided.isEmpty():
            break
        by_symbol = _first_per(undecided, "symbol")
        by_id = _first_per(undecided, "coingecko_id")
        winners = _winners(undecided, by_symbol, by_id)
        won_symbols = winners.select("symbol").distinct().withColumn("_ws", F.lit(True))
        won_ids = (winners.filter(F.col("coingecko_id").isNotNull()).select("coingecko_id").distinct()
                   .withColumn("_wi", F.lit(True)))
        win_keys = winners.select("_ord").withColumn("_won", F.lit(True))
        candidates = (candidates.join(win_keys, "_ord", "left")
                      .join(won_symbols, "symbol", "left")
                      .join(won_ids, "coingecko_id", "left")
                      .withColumn("_status",
                                  F.when(F.col("_status").isNotNull(), F.col("_status"))
                                  .when(F.col("_won"), F.lit("added"))
                                  .when(F.col("_ws") | F.coalesce(F.col("_wi"), F.lit(False)), F.lit("rejected")))
                      .drop("_won", "_ws", "_wi")
                      .checkpoint(eager=True))
    added = (candidates.filter(F.col("_status") == "added")
             .select("symbol", "name", "coingecko_id",
                     F.coalesce("decimals", F.lit(DEFAULT_DECIMALS)).cast("int").alias("decimals"),
                     F.coalesce("is_active", F.lit(True)).alias("is_active")))
    return existing.unionByName(added)


def _winners(undecided: DataFrame, by_symbol: DataFrame, by_id: DataFrame) -> DataFrame:
    """Undecided candidates first at their symbol and, when they have one, at their provider id."""
    first_at_symbol = undecided.join(by_symbol, ["symbol", "_ord"], "left_semi")
    first_at_id = by_id.select(F.col("coingecko_id").alias("_cid"), F.col("_ord").alias("_id_ord"))
    return (first_at_symbol.join(first_at_id, F.col("coingecko_id") == F.col("_cid"), "left")
            .filter(F.col("coingecko_id").isNull() | (F.col("_ord") == F.col("_id_ord")))
            .drop("_cid", "_id_ord"))
