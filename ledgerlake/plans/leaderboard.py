"""Leaderboard jobs: snapshot, current board and rank movement.

Stored valuation runs stand in for leaderboard snapshots: each
``calculated_at`` of the value history is one snapshot of every user valued in
that run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import leaderboard as B
from ledgerlake.operators import valuation as V
from ledgerlake.operators.ranking import dense_rank_desc
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.sources.tables import Tables


def snapshot_leaderboard(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rank every user's latest stored value into one snapshot at ``as_of``."""
    latest = (V.latest_values(Tables(spark, root).portfolio_values)
              .select("user_id", "total_value_usd", F.lit(None).cast("decimal(38,10)").alias("pct_gain_24h")))
    return B.snapshot(latest, as_of)


def _ranked_run(history: DataFrame, at: datetime) -> DataFrame:
    run = B.board_at(history, at, "calculated_at").select("user_id", "total_value_usd", "calculated_at")
    return dense_rank_desc(run, "total_value_usd")


def current_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the most recent snapshot, with their dense ranks."""
    history = Tables(spark, root).portfolio_values
    newest = B.current_board(history.select("user_id", "total_value_usd", "calculated_at"), "calculated_at")
    return (dense_rank_desc(newest, "total_value_usd")
            .select("user_id", "rank", "total_value_usd", F.col("calculated_at").alias("snapshot_at")))


def leaderboard_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's dense rank in every stored snapshot."""
    history = Tables(spark, root).portfolio_values.select(F.col("calculated_at").alias("snapshot_at"), "user_id", "total_value_usd")
    return (dense_rank_desc(history, "total_value_usd", checkpoint=False, within=("snapshot_at",))
            .select("snapshot_at", "user_id", "rank", "total_value_usd"))


def leaderboard_movers(spark: SparkSession, root: str) -> DataFrame:
    """Rank movement of each user between the two most recent snapshots."""
    history = Tables(spark, root).portfolio_values
    instants = B.newest_instants(history, "calculated_at", 2)
    if not instants:
        return spark.createDataFrame([], "user_id string, rank int, previous_rank int, rank_change int")
    latest = _ranked_run(history, instants[0])
    if len(instants) > 1:
        previous = _ranked_run(history, instants[1])
    else:
        previous = spark.createDataFrame([], "user_id string, rank int")
    return B.movers(latest, previous).select("user_id", "rank", "previous_rank", "rank_change")
