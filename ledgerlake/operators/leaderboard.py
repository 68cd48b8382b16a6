"""Leaderboard operators: snapshots, the current board and rank movement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import dense_rank_desc


def snapshot(latest: DataFrame, as_of: datetime, checkpoint: bool = True) -> DataFrame:
    """Rank every user of ``latest`` (``user_id, total_value_usd, pct_gain_24h``) into one snapshot at ``as_of``.

    No top-N cut: every valued user is written. ``checkpoint`` is passed to
    the ranking; callers ranking a stored table pass False.
    """
    ranked = dense_rank_desc(latest, "total_value_usd", checkpoint=checkpoint)
    return ranked.select(F.lit(as_of).alias("snapshot_at"), "user_id", "rank",
                         F.col("total_value_usd").cast("decimal(38,10)").alias("total_value_usd"),
                         F.col("pct_gain_24h").cast("decimal(38,10)").alias("pct_gain_24h"))


def newest_instants(df: DataFrame, column: str, n: int) -> list[datetime]:
    """The ``n`` greatest distinct values of a time column; at most ``n`` values reach the driver."""
    rows = df.select(column).distinct().orderBy(F.col(column).desc()).limit(n).collect()
    return [r[0] for r in rows]


def board_at(snapshots: DataFrame, at: datetime, time_col: str = "snapshot_at") -> DataFrame:
    """Rows of the snapshot taken at ``at``; the equality filter reaches the scan."""
    return snapshots.filter(F.col(time_col) == F.lit(at))


def current_board(snapshots: DataFrame, time_col: str = "snapshot_at") -> DataFrame:
    """Rows of the most recent snapshot only, found with a one-row aggregate and a semi join."""
    newest = snapshots.agg(F.max(time_col).alias(time_col))
    return snapshots.join(F.broadcast(newest), time_col, "left_semi")


def movers(latest: DataFrame, previous: DataFrame) -> DataFrame:
    """Rank change per user of the latest board against the previous one (positive means up)."""
    prev = previous.select("user_id", F.col("rank").alias("previous_rank"))
    return (latest.select("user_id", "rank").join(prev, "user_id", "left")
            .withColumn("rank_change", (F.col("previous_rank") - F.col("rank")).cast("int")))
