"""Reports on the shared state once every job has run: imports, ledger changes, prices, values and ranks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import changes as C
from ledgerlake.operators import exports as X
from ledgerlake.operators import valuation as V
from ledgerlake.operators.leaderboard import snapshot
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.plans.imports import new_ledger_rows
from ledgerlake.plans.ledger import holdings_from
from ledgerlake.plans.prices import prices_after_refresh
from ledgerlake.sources.tables import Tables


def current_holdings(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Holdings after the landed uploads are imported and the change feed is applied."""
    imported = new_ledger_rows(spark, root, as_of).select("user_id", "token_symbol", F.col("signed_amount").alias("total_amount"))
    holdings = (holdings_from(spark, root).unionByName(imported)
                .groupBy("user_id", "token_symbol").agg(F.sum("total_amount").cast("decimal(38,18)").alias("total_amount")))
    return C.apply_to_holdings(holdings, Tables(spark, root).ledger_changes)


def run_full_cycle(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The leaderboard of the latest-value table after imports, changes, new prices and a valuation."""
    history = Tables(spark, root).portfolio_values
    stored = V.latest_values(history).select(
        "user_id", F.col("total_value_usd").alias("old_value"),
        F.col("total_value_change_24h").alias("pct_gain_24h"), F.col("calculated_at").alias("old_at"))
    values = V.value_portfolios(current_holdings(spark, root, as_of), prices_after_refresh(spark, root, as_of))
    latest = V.refresh_gains(V.merge_latest(stored, values, as_of), history, as_of)
    return snapshot(latest, as_of).select("user_id", "rank", "total_value_usd", "pct_gain_24h", "snapshot_at")


def clear_export_backlog(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every pending export request served from the current holdings and prices."""
    pending = Tables(spark, root).export_requests.filter(F.col("status") == "PENDING")
    owners = pending.select("user_id").distinct()
    positions = V.value_positions(current_holdings(spark, root, as_of).join(owners, "user_id", "left_semi"),
                                  prices_after_refresh(spark, root, as_of))
    users = owners.select(F.col("user_id").alias("id"))
    return X.serve(pending, X.csv_documents(users, positions), X.json_documents(users, positions), as_of)
