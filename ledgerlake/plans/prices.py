"""Price jobs: parse provider responses, match them to tokens, refresh the price history, seed the catalogue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import catalog as K
from ledgerlake.operators import prices as P
from ledgerlake.operators import valuation as V
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.operators.ranking import dense_rank_desc
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.plans.ledger import holdings_from
from ledgerlake.schemas import PRICE_SOURCE
from ledgerlake.sources import payloads as PL
from ledgerlake.sources.tables import Tables


def parse_price_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric USD quote in the landed responses."""
    return PL.quotes(Tables(spark, root).price_payloads)


def priceable_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Active tokens with a provider id: the ones the price job asks about."""
    return K.priceable(Tables(spark, root).tokens)


def matched_quotes(payloads: DataFrame, tokens: DataFrame, distinct: bool = True) -> DataFrame:
    """Quotes joined to priceable tokens by provider id; the token side is a checked broadcast.

    With ``distinct`` false, repeated payloads are not removed here (a stream
    removes repeated output rows by key instead).
    """
    wanted = checked_broadcast(K.priceable(tokens).withColumnRenamed("coingecko_id", "provider_id"))
    return (PL.quotes(payloads, distinct).join(wanted, "provider_id")
            .select(F.col("symbol").alias("token_symbol"), "price_usd", "fetched_at"))


def match_prices(spark: SparkSession, root: str) -> DataFrame:
    """Parsed quotes of priceable tokens."""
    t = Tables(spark, root)
    return matched_quotes(t.price_payloads, t.tokens)


def new_price_rows(payloads: DataFrame, tokens: DataFrame, distinct: bool = True) -> DataFrame:
    """Price-history rows for the landed responses, identical rows once (unless ``distinct`` is false)."""
    rows = (matched_quotes(payloads, tokens, distinct)
            .select("token_symbol", "price_usd", F.lit(PRICE_SOURCE).alias("source"), "fetched_at"))
    return rows.distinct() if distinct else rows


def refresh_prices(spark: SparkSession, root: str) -> DataFrame:
    """New price-history rows from the landed responses."""
    t = Tables(spark, root)
    return new_price_rows(t.price_payloads, t.tokens)


def price_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Responses and quote entries that yield no price, with the reason."""
    t = Tables(spark, root)
    e = PL.entries(t.price_payloads)
    known = checked_broadcast(
        t.tokens.filter(F.col("coingecko_id").isNotNull())
        .groupBy(F.col("coingecko_id").alias("provider_id"))
        .agg(F.max(F.col("is_active")).alias("_active")))
    reason = (F.when(~F.col("body_ok"), F.lit("bad body"))
              .when(~F.coalesce(F.col("value_kind").startswith("OBJECT"), F.lit(False))
                    | F.col("usd_kind").isNull() | (F.col("usd_kind") == "VOID"), F.lit("no usd"))
              .when(F.col("price_usd").isNull(), F.lit("usd not a number"))
              .when(F.col("_active").isNull(), F.lit("unknown id"))
              .when(~F.col("_active"), F.lit("token not priceable")))
    return (e.join(known, "provider_id", "left")
            .select("fetched_at", "provider_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .distinct())


def seed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after adding the listed candidates whose symbol and provider id are free."""
    t = Tables(spark, root)
    return K.seed(t.tokens, t.token_listings)


def run_valuation_cycle(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One cycle in order: record new prices, revalue portfolios, rank users; returns the new board."""
    values = V.value_portfolios(holdings_from(spark, root), prices_after_refresh(spark, root, as_of))
    valued = V.with_gain(values, Tables(spark, root).portfolio_values, as_of)
    return (dense_rank_desc(valued, "total_value_usd")
            .select("user_id", "rank", "total_value_usd", "pct_gain_24h", F.lit(as_of).alias("snapshot_at")))


def prices_after_refresh(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest price per token at ``as_of`` once the landed responses have joined the price history."""
    t = Tables(spark, root)
    stored = t.token_prices.select("token_symbol", "price_usd", "fetched_at")
    fresh = (new_price_rows(t.price_payloads, t.tokens)
             .groupBy("token_symbol", "fetched_at").agg(F.max("price_usd").alias("price_usd"))
             .join(stored.select("token_symbol", "fetched_at"), ["token_symbol", "fetched_at"], "left_anti"))
    return P.latest_prices(stored.unionByName(fresh.select("token_symbol", "price_usd", "fetched_at")), as_of)
