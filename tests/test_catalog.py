"""Catalogue seeding against a plain sequential implementation of the same rule."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from support import data_dir
from ledgerlake.operators.catalog import seed
from ledgerlake.plans import prices
from ledgerlake.schemas import SCHEMAS


def seed_in_order(tokens, listings):
    """Walk the candidates one by one, exactly as the rule is stated."""
    symbols = {t["symbol"] for t in tokens}
    ids = {t["coingecko_id"] for t in tokens if t["coingecko_id"] is not None}
    out = [(t["symbol"], t["name"], t["coingecko_id"], t["decimals"], t["is_active"]) for t in tokens]
    order = sorted(listings, key=lambda r: (r["listed_at"], r["symbol"], r["coingecko_id"] is not None,
                                            r["coingecko_id"] or ""))
    for c in order:
        if c["symbol"] in symbols or (c["coingecko_id"] is not None and c["coingecko_id"] in ids):
            continue
        symbols.add(c["symbol"])
        if c["coingecko_id"] is not None:
            ids.add(c["coingecko_id"])
        out.append((c["symbol"], c["name"], c["coingecko_id"],
                    18 if c["decimals"] is None else c["decimals"],
                    True if c["is_active"] is None else c["is_active"]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_seed_matches_sequential_rule(spark, dataset):
    root = data_dir(dataset)
    tokens = [r.asDict() for r in spark.read.parquet(f"{root}/tokens.parquet").collect()]
    listings = [r.asDict() for r in spark.read.parquet(f"{root}/token_listings.parquet").collect()]
    got = sorted((tuple(r) for r in prices.seed_tokens(spark, root).collect()), key=repr)
    assert got == seed_in_order(tokens, listings)


def test_chained_conflicts_and_repeated_seeding(spark):
    # Catalogue rows and listings below are made up for the test.
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    tokens = spark.createDataFrame([("t1", "BTC", "Bitcoin", "bitcoin", 8, True, t0)], SCHEMAS["tokens"])
    at = [datetime(2025, 1, d, tzinfo=timezone.utc) for d in range(2, 8)]
    listings = spark.createDataFrame([
        ("ETH", "Ethereum", "ethereum", None, None, at[0]),     # added
        ("ETH2", "Other", "ethereum", 18, True, at[1]),        # id taken by the added ETH
        ("USDC", "USD Coin", "", 6, None, at[2]),              # empty id is a value
        ("USDT", "Tether", "", 6, True, at[3]),                # same empty id: rejected
        ("btc", "lower", None, None, False, at[4]),            # case differs: added
        ("BTC ", "padded", "bitcoin", None, None, at[5]),      # provider id taken
    ], SCHEMAS["token_listings"])
    once = seed(tokens, listings)
    got = {r.symbol: (r.coingecko_id, r.decimals, r.is_active) for r in once.collect()}
    assert got == {"BTC": ("bitcoin", 8, True), "ETH": ("ethereum", 18, True), "USDC": ("", 6, True),
                   "btc": (None, 18, False)}
    again = seed(once.withColumn("id", once.symbol).withColumn("created_at", once.symbol.cast("timestamp")),
                 listings)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
